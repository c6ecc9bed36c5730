"""Splitting a corpus into shards of nearly equal bytes that keep equal texts together.

Texts are ordered by their CRC-32. Texts that share its upper 16 bits form one
atomic group, so equal texts always share a group and there are never more
than 65,536 groups, whatever the corpus holds. A binary search finds the
smallest capacity with which a greedy pass over the ordered groups needs no
more shards than asked for, and the shards are cut evenly below it. A group
larger than that has a shard of its own.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.shared import written
from runnel.sources.tables import read_table

#: Rows of one group are numbered in so many lanes, so that no task numbers a hot text alone.
LANES = 256


def greedy_cuts(sizes: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Index of the first group of each further shard, or None if ``capacity`` is too small.

    A group above ``capacity`` has a shard of its own.
    """
    ends = np.cumsum(sizes)
    cuts, start, filled = [], 0, 0
    while True:
        stop = max(start + 1, int(np.searchsorted(ends, filled + capacity, side="right")))
        if stop >= len(sizes):
            return cuts
        if len(cuts) == shards - 1:
            return None
        cuts.append(stop)
        start, filled = stop, int(ends[stop - 1])


def even_cuts(sizes: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Cuts into exactly ``shards`` parts, as even as ``capacity``, which no group exceeds, lets them be."""
    ends, n = np.cumsum(sizes), len(sizes)
    # No cut may stand before the one that full shards from the right would have.
    earliest = [n - c for c in greedy_cuts(sizes[::-1], capacity, shards)][::-1]
    earliest = [0] * (shards - 1 - len(earliest)) + earliest
    cuts, start, filled = [], 0, 0
    for i, least in enumerate(earliest):
        aim = filled + (int(ends[-1]) - filled) / (shards - i)
        stop = int(np.searchsorted(ends, aim))
        stop += int(stop == 0 or ends[stop] - aim < aim - ends[stop - 1])
        most = min(int(np.searchsorted(ends, filled + capacity, side="right")), n - (shards - 1 - i))
        start = min(max(stop, least, start + 1), most)
        cuts.append(start)
        filled = int(ends[start - 1])
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cuts of a contiguous partition whose largest shard is as small as can be, and the others even.

    The capacity is the smallest that suffices if larger groups stand alone.
    The stretches between those share the remaining shards by their size, so
    every shard is used if there are groups enough.
    """
    if not len(sizes):
        return []
    shards = min(shards, len(sizes))
    low, high = 1, int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    large = sizes > low
    starts = np.flatnonzero(large | np.append(True, large[:-1])).tolist()
    stretches = np.split(sizes, starts[1:])
    totals = [int(s.sum()) for s in stretches]
    parts = [len(greedy_cuts(s, low, shards)) + 1 for s in stretches]
    for _ in range(shards - sum(parts)):
        fullest = max((i for i, s in enumerate(stretches) if parts[i] < len(s)), key=lambda i: totals[i] / parts[i])
        parts[fullest] += 1
    cuts = [at + c for at, s, n in zip(starts, stretches, parts) for c in [0, *even_cuts(s, low, n)]]
    return cuts[1:]


def text_size(text: Column) -> Column:
    """The text's UTF-8 bytes plus 1; a null text counts as an empty one."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + F.lit(1)).cast("long")


def text_checksum(text: Column) -> Column:
    """CRC-32 of the text in UTF-8; a null text counts as an empty one."""
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Every row of ``docs`` with all its columns, and its ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps. A null ``doc_id`` is
    kept, and repeated rows each take a slot of their own. An empty table gives
    an empty result. Columns of ``docs`` named ``shard`` or ``slot``, as an
    earlier call leaves them, are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id"), text_size(F.col("text")).alias("size"), text_checksum(F.col("text")).alias("text_crc32")
    ).withColumns({
        "unit": F.shiftright("text_crc32", 16).cast("int"),
        "lane": F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int"),
    })
    units = sorted(rows.groupBy("unit").agg(F.sum("size"), F.count("*")).collect())
    cuts = minimax_cuts(np.array([u[1] for u in units], dtype=np.int64), shards)
    shard_of = np.searchsorted(cuts, np.arange(len(units)), side="right").tolist()
    before = [0, *accumulate(u[2] for u in units)]
    first_of = [0, *cuts]
    places = spark.createDataFrame(
        [(u[0], s, before[i] - before[first_of[s]]) for i, (u, s) in enumerate(zip(units, shard_of))],
        "unit int, shard int, unit_slot long",
    )
    earlier_lanes = Window.partitionBy("unit").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (
        rows.groupBy("unit", "lane")
        .agg(F.count("*").alias("n"))
        .withColumn("lane_slot", F.coalesce(F.sum("n").over(earlier_lanes), F.lit(0)))
        .drop("n")
    )
    in_lane = Window.partitionBy("unit", "lane").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("row_slot", F.row_number().over(in_lane) - 1)
        .join(lanes, ["unit", "lane"])
        .join(F.broadcast(places), "unit")  # at most 65,536 rows
        .select("row.*", "shard", (F.col("unit_slot") + F.col("lane_slot") + F.col("row_slot")).alias("slot"))
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Place all documents in ``shards`` shards of nearly equal bytes, and list what stands where.

    The shards themselves, with all columns, are written to the shared folder.
    """
    placed = written(assign_shards(read_table(spark, tables_dir, "documents"), shards), "shards")
    return placed.select(
        "doc_id", text_size(F.col("text")).alias("size"), text_checksum(F.col("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
