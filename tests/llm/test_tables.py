"""Shards, source mixes, vector search and the whole pipeline against plain Python."""

from __future__ import annotations

import importlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runnel.llm.exact_search import integer_vector, nearest
from runnel.llm.sharding import assign_shards, document_shards, minimax_cuts
from runnel.llm.source_mix import document_mix, mixed_documents


def test_minimax_cuts_equal_all_partitions():
    draw = np.random.default_rng(2)

    def best(sizes, shards):
        if shards == 1 or len(sizes) == 1:
            return sum(sizes)
        return min([sum(sizes)] + [max(sum(sizes[:i]), best(sizes[i:], shards - 1)) for i in range(1, len(sizes))])

    for _ in range(60):
        sizes, shards = draw.integers(1, 30, draw.integers(1, 9)), int(draw.integers(1, 5))
        parts = np.split(sizes, minimax_cuts(sizes, shards))
        assert len(parts) <= shards and max(p.sum() for p in parts) == best(list(sizes), shards)


def test_one_large_group_leaves_the_other_shards_even():
    for at in (0, 700, 2000, 3999):
        sizes = np.random.default_rng(at).integers(80, 120, 4000)
        sizes[at] = 200_000  # a third of all
        parts = np.sort([p.sum() for p in np.split(sizes, minimax_cuts(sizes, 16))])
        assert len(parts) == 16 and parts[-1] == 200_000 and parts[-2] < 1.2 * parts[0]


def test_all_shards_are_used():
    draw = np.random.default_rng(6)
    for _ in range(300):
        sizes, shards = draw.integers(1, 10 ** draw.integers(1, 5, 40))[: draw.integers(1, 40)], int(draw.integers(1, 20))
        parts = np.split(sizes, minimax_cuts(sizes, shards))
        assert len(parts) == min(shards, len(sizes)) and all(map(len, parts))


def test_shards_keep_equal_texts_together(spark, documents, prose, tmp_path):
    texts = [prose(20 + i % 30, i) for i in range(600)] + [prose(10, 1)] * 200 + [None, "", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_shards(spark, str(tmp_path), 4).collect()
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        by_shard[r.shard].append(r)
        by_text[text].add(r.shard)
    assert len(got) == len(texts) and set(by_shard) == {0, 1, 2, 3}
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    assert assign_shards(documents([]), 4).count() == 0


def test_shards_hold_whole_rows(spark, documents, prose):
    docs = documents([prose(9, i) for i in range(50)] + [None, ""])
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    placed = assign_shards(docs, 4)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert Counter(placed.drop("shard", "slot").collect()) == Counter(docs.collect())
    assert assign_shards(placed, 4).columns == placed.columns


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Clamp and redistribute until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight, free, left, target = {s: weights[i % 3] for i, s in enumerate(names)}, set(names), share * sum(sizes.values()), {}
    while free:
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if part[s] > most * sizes[s]}
        if not over:
            return target | part
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_meets_capped_targets(spark, documents, prose, tmp_path):
    sources = [(None, "b", "a", "é", "Z", "c", "d")[0 if i % 3 == 0 else i % 7] for i in range(400)]
    texts = [None if i % 50 == 7 else prose(1 + i * 7 % 300, i) for i in range(400)]
    documents(texts, sources).write.parquet(str(tmp_path / "documents.parquet"))
    got = document_mix(spark, str(tmp_path)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[sources[r.doc_id]] and r.target == pytest.approx(want[sources[r.doc_id]])
    assert {s: abs(taken[s] - want[s]) < 1 for s in sizes} == dict.fromkeys(sizes, True)
    assert sorted(got) == sorted(document_mix(spark, str(tmp_path)).collect())


def test_mixed_documents_keep_their_columns(documents, prose):
    docs = documents([prose(50, i) for i in range(60)] + [None, ""])
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert mixed_documents(documents([])).count() == 0


def test_nearest_equals_all_products(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in draw.normal(0, 0.15, 24)]) for i in range(700)]
    vectors += [(700 + i, vectors[3][1]) for i in range(60)]  # ties
    odd = [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (None, vectors[0][1]), (5, vectors[5][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    table = table.select("vec_id", integer_vector(table["embedding"]).alias("vector"))
    got = defaultdict(list)
    for r in nearest(table.where("vec_id % 20 = 0"), table, 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    whole = np.floor(np.array([v for _, v in vectors], dtype=np.float32).astype(float) * 64).astype(int)
    assert set(got) == set(range(0, 760, 20))
    for q, rows in got.items():
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:20]
        assert rows == [(-s, i) for s, i in scores]
    assert nearest(table.limit(0), table, 20).count() == 0


def test_pipeline_applies_every_decision(spark, documents, prose, tmp_path):
    pipeline = importlib.import_module("corpus_pipeline")
    good = [prose(80, i, 5000) for i in range(60)]
    junk = [prose(10, i) + " BUY!! NOW!!" * 20 for i in range(60)]
    passage = prose(20, 999, 5000)
    texts = good + junk + [good[0], good[1] + " end", f"{prose(70, 800, 5000)} {passage}", None, ""]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.schema == docs.schema
        kept.append({r.doc_id for r in after.collect()})
        docs = after
    assert kept[0] >= {*range(60), 120, 121, 122} and not kept[0] & set(range(60, 120))
    assert kept[1] == kept[0] - {120, 121} and kept[2] == kept[1] - {122}
    shards = pipeline.run(spark, str(tmp_path))
    assert shards.select("shard", "slot").distinct().count() > 50
    assert {tuple(r) for r in shards.drop("shard", "slot").collect()} == {tuple(r) for r in docs.collect()}


def test_one_row_of_each_group_stays(spark, prose):
    pipeline = importlib.import_module("corpus_pipeline")
    a, b, c, d = (prose(60, i, 5000) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (5, a), (5, c), (None, b), (None, d), (None, d), (7, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (5, c), (None, d), (7, None), (None, "")])


def test_stages_accept_odd_tables(spark, data_root):
    pipeline = importlib.import_module("corpus_pipeline")
    assert pipeline.run(spark, os.path.join(data_root, "odd")).count() > 0
