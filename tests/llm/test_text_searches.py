"""Near duplicates, benchmark passages and licence notices against brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from runnel.llm import near_duplicates
from runnel.llm.components import connected_components
from runnel.llm.decontamination import benchmark_hits, benchmark_phrases, contaminated_documents, phrase_matches, word_places
from runnel.llm.license_notices import notice_spans
from runnel.llm.near_duplicates import near_duplicate_groups

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def component_of(n, links):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [root(i) for i in range(n)]


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(51, 70)] + [(80, 81), (81, 82), (82, 80), (90, 90)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = component_of(100, links)
    assert got == {i: want[i] for i in got}
    assert set(got) == {*range(1, 31), *range(51, 70), 81, 82}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words_each, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, prose, words_each, percent):
    texts = [None, "", "  ", "one", "One", "two words", "two  WORDS"]
    for seed in range(6):
        base = prose(120, seed).split()
        texts += [" ".join(base), " ".join(base)]
        for cut in range(1, 14):  # ever more changed words, on both sides of the bound
            changed = list(base)
            for i in range(0, cut):
                changed[(i * 17 + seed) % 120] = f"x{i}y{cut}"
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        n = min(words_each, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    want = component_of(len(texts), links)
    got = {r.doc_id: r for r in near_duplicate_groups(documents(texts), words_each, percent).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_pairs_of_template_documents_grow_with_their_number(documents, monkeypatch):
    """Made-up documents of one template, each similar to a few of the others only."""
    compared, confirmed = [], near_duplicates.confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    totals = []
    for n in (300, 600):
        draw, texts = random.Random(n), []
        for _ in range(n):
            words = [f"t{i}" for i in range(100)]
            for at in (12, 40, 61, 88):
                words[at] = f"v{draw.randrange(12)}"
            texts.append(" ".join(words))
        compared.clear()
        got = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts), 3, 85).collect()}
        totals.append(sum(compared))

        sets, component = [{t[i : i + 3] for i in range(98)} for t in (tuple(t.split()) for t in texts)], list(range(n))
        for a in range(n):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if component[a] != component[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((component[a], component[b]))
                    component = [low if c == high else c for c in component]
        assert got == dict(enumerate(component))
    assert totals[1] < 3 * totals[0]


def test_a_document_is_compared_with_few_of_a_large_group(documents, monkeypatch):
    """Made-up documents of one template: most have many in their group that are almost similar."""
    compared, confirmed = [], near_duplicates.confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    draw, texts = random.Random(7), []
    for _ in range(400):
        words = [f"t{i}" for i in range(100)]
        for at in (12, 40, 61, 88):
            words[at] = f"v{draw.randrange(10)}"
        texts.append(" ".join(words))
    groups = near_duplicate_groups(documents(texts), 3, 85)
    assert groups.select("component_id").distinct().count() == 1
    assert sum(compared) < 12 * len(texts)


def test_near_duplicates_of_empty_table_and_null_ids(documents, spark):
    assert near_duplicate_groups(documents([])).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (9, "a b c")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in got if r.doc_id is not None) == [3, 3, 3]
    assert len(got) == 5


def test_benchmark_hits_equal_brute_force(spark, documents, prose):
    items = {1: prose(25, 1), 2: prose(14, 2), 3: "Short É item", 4: "", 5: None, 6: "lone", 7: prose(25, 1)}
    long = prose(3000, 9)
    texts = [
        None, "", "...", items[1], f"{prose(30, 5)} {items[1][:60]} {prose(9, 6)}", f"{items[2].upper()}, {items[2]}",
        "a short É, Item. lone", "short é item", f"lone {long} {items[2]} lone", long, items[1], "short É item short É item",
    ]
    benchmark = spark.createDataFrame([(k, v, "x") for k, v in items.items()] + [(2, items[2], "x")], "item_id long, text string, key string")
    got = {r.key.doc_id: r for r in benchmark_hits(documents(texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, found = WORD.findall(lowered(text)), set(), set()
        for item, passage in items.items():
            whole = WORD.findall(lowered(passage))
            for window in ([whole] if 0 < len(whole) < 10 else [whole[j : j + 10] for j in range(len(whole) - 9)]):
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found)), text
    assert len(got) == len(texts)


def test_short_items_spare_documents_that_only_mention_them(spark, documents, prose):
    items = ["yes", "blue whale", prose(10, 1), prose(30, 2)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    clean = ["yes it was so", f"a blue whale, yes: {prose(40, 3)}", "yes blue whale and other kinds", "yes no", None, ""]
    bad = ["Yes!", "the blue whale", "yes yes or yes", f"{prose(50, 4)} {items[2]}", f"{prose(50, 5)} {' '.join(items[3].split()[7:17])} yes"]
    found = contaminated_documents(documents(clean + bad), benchmark).select("key.doc_id").collect()
    assert sorted(r.doc_id for r in found) == list(range(len(clean), len(clean + bad)))


def test_benchmark_hits_without_documents_or_items(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(documents([]), nothing).count() == 0
    assert [(r.n_words, r.n_hit) for r in benchmark_hits(documents(["a b"]), nothing).collect()] == [(2, 0)]


def test_phrases_with_words_out_of_place(spark, documents):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    phrases, _ = benchmark_phrases(benchmark, 10)
    docs = documents(["x alpha beta gamma delta", "alpha gamma beta delta", "alpha x x x beta gamma delta"])
    found = phrase_matches(word_places(docs, phrases), phrases, slack=1).groupBy("key.doc_id").agg(F.max("exact").alias("exact"))
    assert {r.doc_id: r.exact for r in found.collect()} == {0: True, 1: False}


def test_notices_exact_near_and_absent():
    base = lambda text: [(s["label"], s["first_word"], s["last_word"]) for s in notice_spans(text)[1] if s["base"]]
    assert base("É! All rights reserved. ALL RIGHTS, reserved; CC-BY cc by") == [("cc-by", 7, 8), ("cc-by", 9, 10), ("reserved", 1, 3), ("reserved", 4, 6)]
    n, spans = notice_spans("under the generel public licence é")
    assert n == 6 and [(s["label"], s["first_word"], s["last_word"], s["errors"]) for s in spans] == [("gpl", 2, 4, 2)]
    assert notice_spans("al rights reserved all rights reserved")[1][-1]["first_word"] in (0, 3)
    for text in ("", "...", "rights are not reserved", "general republic", "access by acc byte"):
        assert notice_spans(text)[1] == []
    long = "word " * 50_000 + "all rights reserved"
    assert base(long) == [("reserved", 50_000, 50_002)]
