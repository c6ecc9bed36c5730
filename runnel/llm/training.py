"""Choosing the labelled documents a model learns from."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes are counted by their upper bits, so that no task ranks more than the rows of a few such parts.
HASH_BITS = 16


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from; a null id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, each: int) -> DataFrame:
    """``doc_id`` and label of up to ``each`` documents per label: those with the smallest hash of the id.

    Rows with a null label or id and held-out ones are left out. Repeated rows
    are drawn once, and so many of them can make the sample smaller. Only the
    lowest range of hashes that holds ``each`` rows is ranked.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", label)
    rows = rows.withColumn("part", F.shiftright(F.xxhash64("doc_id"), 64 - HASH_BITS).cast("int"))
    below = Window.partitionBy(label).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(label, "part").agg(F.count("*").alias("n")).withColumn("below", F.coalesce(F.sum("n").over(below), F.lit(0)))
    lowest = counts.where(F.col("below") < each).groupBy(label).agg(F.max("part").alias("highest")).withColumnRenamed(label, "of")
    low = rows.join(lowest, (F.col(label) == F.col("of")) & (F.col("part") <= F.col("highest"))).select("doc_id", label).distinct()
    drawn = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return low.withColumn("drawn", F.row_number().over(drawn)).where(F.col("drawn") <= each).drop("drawn")


def in_memory(texts: pa.Array, most_texts: int, most_bytes: int = 1 << 22) -> Iterator[list[str | None]]:
    """Deal a batch into lists of few enough texts and bytes; a longer text gets a list of its own."""
    held, size = [], 0
    for text in texts:
        length = text.as_buffer().size if text.is_valid else 0
        if held and (len(held) == most_texts or size + length > most_bytes):
            yield held
            held, size = [], 0
        held.append(text.as_py())
        size += length
    if held:
        yield held
