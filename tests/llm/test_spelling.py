"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from runnel.llm.spelling import FREQUENT, SHORTEST_WORD, Grams, document_spellings, spelling_groups


def edits(word, letters):
    cuts = range(len(word) + 1)
    yield from (word[:i] + word[i + 1 :] for i in cuts[:-1])
    yield from (word[:i] + c + word[i:] for i in cuts for c in letters)
    yield from (word[:i] + c + word[i + 1 :] for i in cuts[:-1] for c in letters)


def expected(counts):
    letters, rows = sorted(set("".join(counts))), {}
    for word, n in counts.items():
        near = {e for e in edits(word, letters) if e in counts and e != word}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= 2 * n else None
        rows[word] = [form, None, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        row[1] = root
    return {w: tuple(r) for w, r in rows.items()}


@settings(max_examples=150, deadline=None)
@given(st.text("abcé", min_size=SHORTEST_WORD, max_size=9), st.sets(st.text("abcé^$", min_size=2, max_size=3)), st.integers(0, 3))
def test_words_one_edit_apart_share_a_key_under_any_dictionary(word, long, frequent):
    grams = Grams({g: 1 + hash(g) % 5 for g in long} | {g[:2]: frequent for g in long if len(g) == 3}, FREQUENT)
    keys = set(grams.postings(word))
    for other in set(edits(word, "abcé")) - {word}:
        if len(other) >= SHORTEST_WORD:
            assert keys & set(grams.postings(other)), other


def test_groups_equal_all_pairs(spark):
    draw = random.Random(3)
    syllables = ["th", "er", "in", "on", "ba", "né", "sto", "ÿ", "a"]
    counts = {w: int(draw.paretovariate(0.7)) for w in {"".join(draw.choices(syllables, k=draw.randrange(3, 6))) for _ in range(3000)} if len(w) > 4}
    got = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n int"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == expected(counts)
    assert spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_documents(spark, documents, tmp_path):
    draw = random.Random(5)
    vocabulary = ["Colour", "color", "colors", "CAFÉS", "cafés", "étude", "etude", "ab", "x×y÷zz", "w" * 300]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(80))) + "-colour1color" for _ in range(300)] + [None, "", "123 ,"]
    docs = documents(texts)
    docs = docs.unionByName(docs.where("doc_id < 20"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = Counter()
    for doc_id, text in [*enumerate(texts), *enumerate(texts[:20])]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert {r.word: tuple(r)[1:] for r in document_spellings(spark, str(tmp_path)).collect()} == expected(counts)
