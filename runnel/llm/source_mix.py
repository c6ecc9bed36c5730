"""Mixing the sources of a corpus to target weights.

Every source gets a share of the wanted words by its weight, but no more than
``max_epochs`` times what it holds: the excess goes to the other sources by
weight until none is above its limit. A source whose target is 1.3 times its
size is repeated once in whole, and a seeded 30 % of its words once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.shared import written
from runnel.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Each source is dealt into so many cells by a seeded hash; running sums stay within a cell.
CELLS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.filter(parts, lambda w: w != "")).cast("long")


def source_targets(sizes: DataFrame, share: float, max_epochs: float, weights: tuple[float, ...]) -> DataFrame:
    """Add ``target`` to ``source, source_size`` by capped water-filling.

    Sources stand in code-point order, null last, and take ``weights`` in turn.
    Ordered by limit per weight, the sources below the water level are exactly
    those at their limit; each row's level is what would remain for it and
    all after it, so one pass finds where redistribution settles.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(max_epochs))})
        .withColumns({"ratio": F.col("limit") / F.col("weight"), "wanted": F.sum("source_size").over(everything) * F.lit(share)})
        .withColumn("level", (F.col("wanted") - before) / rest)
        .withColumn("water", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("water") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def repetitions(
    rows: DataFrame, share: float = 1.5, max_epochs: float = 2.0, weights: tuple[float, ...] = WEIGHTS, seed: int = 7
) -> DataFrame:
    """How much of each row of ``row, source, size, place`` the mix takes.

    ``place`` is a hash of the row that fixes its seeded order. Adds
    ``source_size``, ``target``, ``whole`` (full repetitions) and ``extra``
    (words of one more, less than the whole row only for the last row a source needs).
    """
    drawn = F.xxhash64(F.lit(seed), "place")
    rows = rows.withColumns({"drawn": drawn, "cell": F.pmod(drawn, F.lit(CELLS)).cast("int")})
    cells = written(rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size")), "mix-cells")
    targets = source_targets(
        cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), share, max_epochs, weights
    )
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = (
        cells.withColumn("before", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("whole", whole)
        .select(
            "of", F.col("cell").alias("of_cell"), "source_size", "target", "whole",
            (F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long") - F.col("before")).alias("left"),
        )
    )
    above = Window.partitionBy("source", "cell").orderBy("drawn", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("left") - F.coalesce(F.col("above"), F.lit(0))
    return (
        rows.withColumn("above", F.sum("size").over(above))
        .join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("of_cell")))
        .withColumn("extra", F.greatest(F.lit(0), F.least(left, F.col("size"))))
        .select("row", "size", "source_size", "target", "whole", "extra")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, columns unchanged.

    A row's last repetition is in the result if the mix takes at least half of
    it. Rows without words follow the whole repetitions of their source. A null
    source is a source of its own.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("place")
    )
    last = ((F.col("size") > 0) & (F.col("extra") * 2 >= F.col("size"))).cast("int")
    return (
        repetitions(rows, **options)
        .select("row", F.explode(F.array_repeat(F.lit(0), (F.col("whole") + last).cast("int"))))
        .select("row.*")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document.

    Null texts have no words and a null source is a source of its own; repeated
    rows are taken one by one, and an empty table gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents")
    rows = written(
        docs.select(F.struct("doc_id").alias("row"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.crc32("text")).alias("place")),
        "mix-sizes",
    )
    return repetitions(rows).select(
        "row.doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("extra")).cast("long").alias("taken")
    )
