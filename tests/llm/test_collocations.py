"""Collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from runnel.llm.collocations import collocations, cut_score, document_collocations


def expected(rows, best, least):
    counts = defaultdict(lambda: [None, Counter(), Counter(), Counter()])
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"][n].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        found = []
        for phrase, a in [*f[2].items(), *f[3].items()]:
            covered = len(phrase) == 2 and any(phrase in (t[:2], t[1:]) and n >= least and 100 * n >= 50 * a for t, n in f[3].items())
            if a >= least and not covered:
                cuts = [(f[k][phrase[:k]], f[len(phrase) - k][phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        total = sum(f[1].values())
        result += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(result)


@pytest.fixture
def rows():
    draw = random.Random(8)
    common = ["New York City", "new york", "of the", "in Spite of", "é😀 ÿ", "x\ty", "a b c"]
    rows = []
    for i in range(400):
        words = [draw.choice(common) if draw.random() < 0.4 else f"w{int(draw.paretovariate(0.6)) % 60}" for _ in range(draw.randrange(50))]
        rows.append(("".join(w + draw.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"]) for w in words), draw.choice(["en", "en", "de", None])))
    return rows + rows[:9] + [(None, "en"), ("", None), (" ,", "fr"), ("one word only", "fr"), ("to to to " * 3000, "es")]


@pytest.mark.parametrize("best, least", [(5, 3), (40, 10), (10_000, 2)])
def test_collocations_equal_all_phrases(spark, rows, best, least):
    table = spark.createDataFrame([(t, x, "k", 1) for t, x in rows], "text string, lang string, phrase string, n int").repartition(5)
    assert sorted(tuple(r) for r in collocations(table, best, least).collect()) == expected(rows, best, least)


def test_more_is_grown_where_longer_phrases_take_the_places(spark):
    # Every strong pair stands in a triple, so the first floor leaves places open.
    rows = [(f"a{i} b{i} c{i}", "en") for i in range(30) for _ in range(12)] + [(f"p{i} q{i}, p{i}, q{i}", "en") for i in range(60) for _ in range(10 + i % 7)]
    table = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(tuple(r) for r in collocations(table, 50, 10).collect()) == expected(rows, 50, 10)


def test_tables_without_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_collocations(spark, str(tmp_path)).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 98_765_432_109, 99_999_999_977, 98_765_432_111
    row = spark.range(1).selectExpr(f"{a}L AS a", f"{l}L AS l", f"{r}L AS r").select(cut_score("a", "l", "r").alias("score")).first()
    assert row.score == 10**6 * a * a // (l * r)
