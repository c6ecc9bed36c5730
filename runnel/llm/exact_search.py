"""Exact nearest vectors by inner product, taking large components first.

Queries and candidates are dealt into blocks, and each pair of blocks is one
unit of work. Inside it the candidates' components are posted by quantised
impact, the power of two that their magnitude reaches. Scores grow segment by
segment from the highest impact down. What is still unseen of a score is
bounded by the lengths of the query and of the candidate's unseen components;
once that proves all but a few candidates too low, the rest are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.session import ship_package
from runnel.sources.tables import read_table

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
#: Scoring exactly costs less than another segment once so few candidates are left.
FEW = 0.02


def impact_segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Components of one impact at a time, highest first, with what is left after each."""
    left = vectors.copy()
    impact = 2.0 ** np.floor(np.log2(max(1.0, np.abs(vectors).max(initial=0))))
    while left.any():
        segment = np.where(np.abs(left) >= impact, left, 0)
        left -= segment
        impact /= 2
        yield segment, left


def possible_members(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which (query, vector) pairs can be among a query's ``k`` best; never leaves one out.

    ``own`` marks the pairs that are no candidates.
    """
    open_pairs = ~own
    if len(vectors) <= k:
        return open_pairs
    seen = np.zeros((len(queries), len(vectors)))
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    for segment, left in impact_segments(vectors):
        seen += queries @ segment.T
        unseen = lengths * np.linalg.norm(left, axis=1)[None, :] * (1 + 1e-9)
        sure = np.where(own, -np.inf, seen - unseen)
        bar = -np.partition(-sure, k - 1, axis=1)[:, k - 1]
        open_pairs = ~own & (seen + unseen >= bar[:, None])
        if open_pairs.mean() < FEW:
            break
    return open_pairs


def best_of_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors of one block, ties to the smaller id."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    q, v = (np.stack(x["vector"].to_numpy()).astype(np.int64) for x in (queries, vectors))
    q_ids, v_ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    own = q_ids[:, None] == v_ids[None, :]
    parts = []
    for i, among in enumerate(possible_members(q.astype(float), v.astype(float), own, k)):
        found = np.flatnonzero(among)
        scores = v[found] @ q[i]
        best = np.lexsort((v_ids[found], -scores))[:k]
        parts.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": v_ids[found[best]], "score": scores[best]}))
    return pd.concat(parts)


def integer_vector(embedding: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null if a component is null or not finite."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector`` (integers). A query is no
    candidate of its own; rows with a null id or vector take no part, repeated
    rows count once, and only vectors of a query's own length are compared.
    """
    ship_package(vectors.sparkSession)
    sides = [
        x.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", F.size("vector").alias("width")).distinct()
        for x in (queries, vectors)
    ]
    blocks = [max(1, -(-x.count() // n)) for x, n in zip(sides, (QUERY_BLOCK, VECTOR_BLOCK))]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    keys = ["width", "query_block", "vector_block"]
    asked = sides[0].withColumn("query_block", own[0]).withColumn("vector_block", every[1]).groupBy(*keys)
    held = sides[1].withColumn("vector_block", own[1]).withColumn("query_block", every[0]).groupBy(*keys)
    found = asked.cogroup(held).applyInPandas(lambda q, v: best_of_block(q, v, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors, k)
