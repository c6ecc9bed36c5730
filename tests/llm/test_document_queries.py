"""Every column of the document queries against plain Python, on made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from runnel.llm.decontamination import document_contamination
from runnel.llm.exact_search import nearest_embeddings
from runnel.llm.language_labels import document_languages
from runnel.llm.license_notices import document_notices
from runnel.llm.quality_model import document_quality
from runnel.llm.token_counts import document_token_counts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SYLLABLES = {"en": ["the", "sh", "ing", "ow", "th", "ea", "ck", "ly"], "fi": ["kä", "yö", "llä", "uu", "nen", "ää", "tt", "ki"]}
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score string, id string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def prose(lang, n, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 4))) for _ in range(n))


def junk(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("$#%0123456789|=", k=6)) for _ in range(n))


ITEMS = {"b1": prose("en", 25, "item1"), "b2": prose("fi", 10, "item2"), "b3": prose("en", 4, "item3"), "b4": None}


def made_up_documents():
    langs = ["en", "fi"]
    rows = [(i, prose(langs[i % 2], 30 + i % 20, i), langs[i % 2]) for i in range(120)]
    rows += [(200 + i, junk(40, i), None) for i in range(60)]
    odd = [
        None, "", " \n", "!?! ...", "CC BY", "cc-by 4.0, CC  BY; ccby", "GNU General\nPublic License. All rights reserved. ALL RIGHTS RESERVED!",
        f"{prose('en', 9, 1)} {ITEMS['b1'].upper()} {ITEMS['b3']}", " ".join(ITEMS["b1"].split()[3:14]), " ".join(ITEMS["b1"].split()[3:12]),
        f"{ITEMS['b2']} {ITEMS['b2']}", f"{prose('en', 15_000, 2)} all rights reserved {ITEMS['b2']} {prose('en', 15_000, 3)}",
    ]
    rows += [(300 + i, text, None) for i, text in enumerate(odd)]
    return rows + rows[-12:-1] + rows[:3]  # repeated rows


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(i, text, lang, "s", 1, "x", "y") for i, text, lang in rows], SCHEMA)
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = sorted({(i, int(i < 200), 0) for i, _, _ in rows if i < 300})
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    kinds = {"documents": SCHEMA, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id string, text string"}
    for name, schema in kinds.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def columns(df, *names):
    return Counter(tuple(r) for r in df.select(*names).collect())


def test_token_counts(spark, rows, tables):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = [(i, len((text or "").encode()), len(model.encode(text or ""))) for i, text, _ in rows]
    got = columns(document_token_counts(spark, tables), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert got == Counter((*c, c[2] > 4096) for c in counts)


def test_contamination(spark, rows, tables):
    expected = Counter()
    for i, text, _ in rows:
        words, hit, found = words_of(text), set(), []
        for item, passage in ITEMS.items():
            whole = words_of(passage)
            windows = [whole[j : j + 10] for j in range(max(1, len(whole) - 9))] if whole else []
            inside = {at + j for w in windows for at in places(words, w) for j in range(len(w))}
            hit |= inside
            found += [item] if inside else []
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i, len(words), len(hit), len(found), digest, bool(hit)] += 1
    names = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert columns(document_contamination(spark, tables), *names) == expected


def test_notices(spark, rows, tables):
    expected = Counter()
    for i, text, _ in rows:
        words = words_of(text)
        found = [(at, label) for phrase, label in BASE.items() for at in places(words, phrase.split())]
        starts = [at for at, _ in found]
        expected[i, len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))] += 1
    got = document_notices(spark, tables)
    assert columns(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for r in got.collect():
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_languages(spark, rows, tables):
    texts, right = {i: (text, lang) for i, text, lang in rows}, []
    got = document_languages(spark, tables).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in rows)
    for r in got:
        text, lang = texts[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        right += [r.lang_pred == lang] if r.held_out and lang else []
    assert len(right) > 10 and sum(right) >= 0.95 * len(right)


def test_quality(spark, rows, tables):
    right = []
    got = document_quality(spark, tables).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in rows)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
        right += [r.predicted == (r.doc_id < 200)] if r.held_out and r.doc_id < 300 else []
    assert len(right) > 10 and sum(right) >= 0.95 * len(right)


def test_nearest_embeddings(spark, tmp_path):
    draw = random.Random(4)
    vectors = [(i, [draw.choice([-0.5, 0.01, 0.3, draw.uniform(-1, 1)]) for _ in range(8)]) for i in range(90)]
    vectors += [(90, None), (91, [None] * 8), (100, [math.nan] * 8), (101, [math.inf] * 8), (120, vectors[20][1]), (121, vectors[20][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = Counter()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        expected.update((q, rank, i, -score) for rank, (score, i) in enumerate(best, 1))
    assert columns(nearest_embeddings(spark, str(tmp_path)), "query_id", "rank", "vec_id", "score") == expected


@pytest.mark.parametrize(
    "query", [document_token_counts, document_contamination, document_notices, document_languages, document_quality], ids=lambda q: q.__name__
)
def test_without_documents(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
