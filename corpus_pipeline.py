"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)`` and works on all rows of ``docs``.
All but the last return the columns of ``docs``. Each result is written to the
shared folder before the next stage reads it, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.decontamination import contaminated_documents, document_key
from runnel.llm.near_duplicates import near_duplicate_groups
from runnel.llm.quality_model import accepted_documents
from runnel.llm.shared import written
from runnel.llm.sharding import assign_shards
from runnel.llm.source_mix import mixed_documents
from runnel.sources.tables import read_table

SHARDS = 16


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, null ids last.

    Every row counts for itself, so ids may be null, repeated or stand on
    several texts. Texts without words are like no other and stay.
    """
    # Numbers given to rows hold only once they are written.
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"))
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("component"))
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    best = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    members = written(groups.join(ids, "row"), "group-members")
    kept = members.groupBy("component").agg(best.alias("row")).select("row")
    copies = written(members.select("row").join(kept, "row", "left_anti"), "copies")
    return rows.join(copies, "row", "left_anti").select("document.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a 10-word window of a benchmark item or are mostly one shorter item."""
    found = written(contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")), "contaminated")
    return docs.join(found, document_key(docs["doc_id"], docs["text"]) == found["key"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source has its target weight."""
    return mixed_documents(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard of nearly equal bytes and a slot in it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated_documents),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
