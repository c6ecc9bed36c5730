"""Token counts, learned models and chat rendering; all texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.llm import language_labels, quality_model
from runnel.llm.chat_format import conversation_digests, escape, format_conversations, in_calls, load_tokenizer, read_loss_texts, read_turns, unescape
from runnel.llm.token_counts import load_counter, token_count
from runnel.llm.training import held_out, in_memory, labelled_sample

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
BYTES = os.path.join(TOKENIZERS, "byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab é▁\n\t<s>/.1漢", max_size=30), max_size=4))
def test_token_counts_equal_whole_encoding(texts):
    import sentencepiece

    with open(PIECES, "rb") as f:
        model = f.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert load_counter(model)(texts) == [len(whole.encode(t)) for t in texts]


def test_token_counts_of_null_and_long_texts(spark, documents):
    counted = documents([None, "", "word " * 60_000, "x" * 100_000]).select("doc_id", token_count(spark, F.col("text"), PIECES).alias("n"))
    got = {r.doc_id: r.n for r in counted.collect()}
    assert got[0] == got[1] == 0 and got[2] == 60_001 and got[3] > 1000
    assert documents([]).select(token_count(spark, F.col("text"), PIECES)).count() == 0


def test_chain_probabilities_equal_enumeration():
    draw = np.random.default_rng(0)
    sizes, transitions = np.array([2, 4, 1]), draw.normal(size=(3, 3))
    scores = draw.normal(size=(7, 3))
    got, _ = language_labels.chain_marginals(scores, sizes, transitions)
    at = 0
    for size in sizes:
        want = np.zeros((size, 3))
        for path in np.ndindex(*[3] * size):
            weight = np.exp(sum(scores[at + i, l] for i, l in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
            for i, label in enumerate(path):
                want[i, label] += weight
        assert np.allclose(got[at : at + size], want / want.sum(axis=1, keepdims=True))
        at += size


def test_languages_of_mixed_text(spark):
    draw = random.Random(1)
    word = {"xx": lambda: "".join(draw.choices("bcd", k=2)) + "ing", "yy": lambda: "".join(draw.choices("rst", k=2)) + "ando"}
    passages = [(name, [make() for _ in range(40)]) for name, make in word.items() for _ in range(30)]
    model = language_labels.train(passages, steps=60)
    mixed = [word["xx"]() for _ in range(300)] + [word["yy"]() for _ in range(40)]
    labels = model.label_words([mixed, [], ["bcing"]])
    assert [model.languages[i] for i in labels[0].argmax(axis=1)] == ["xx"] * 300 + ["yy"] * 40
    assert [len(x) for x in labels] == [340, 0, 1]
    docs = spark.createDataFrame([(0, " ".join(mixed)), (1, None), (2, "12 .."), (3, "rsando"), (4, "² ½ Ⅷ")], "doc_id long, text string")
    got = docs.select("doc_id", language_labels.language_of(spark, F.col("text"), model).alias("x")).select("doc_id", "x.*").collect()
    assert {r.doc_id: r.lang_pred for r in got} == {0: "xx", 1: "und", 2: "und", 3: "yy", 4: "und"}
    spans = {r.doc_id: [(s.first_word, s.last_word, s.lang) for s in r.spans] for r in got}
    assert spans == {0: [(0, 299, "xx"), (300, 339, "yy")], 1: [], 2: [], 3: [(0, 0, "yy")], 4: []}
    assert all(0.5 < s.probability <= 1 for r in got for s in r.spans)


def test_all_letters_of_text_without_spaces_count():
    draw = random.Random(2)
    passages = [(name, ["".join(draw.choices(letters, k=6)) for _ in range(40)]) for name, letters in (("xx", "bcd"), ("yy", "rst")) for _ in range(30)]
    model = language_labels.train(passages, steps=60)
    text = "".join(draw.choices("bcd", k=40)) + "".join(draw.choices("rst", k=400))
    words = language_labels.language_words(text)
    assert "".join(words) == text
    labels = model.label_words([words])[0]
    assert [model.languages[i] for i in labels.argmax(axis=1)] == ["xx"] + ["yy"] * 10
    assert language_labels.main_language(model.spans(labels))[0] == "yy"


def test_languages_without_any_label(spark):
    docs = spark.createDataFrame([(0, "a b", None), (1, None, None)], "doc_id long, text string, lang string")
    model = language_labels.learn_languages(docs)
    assert [r[0].lang_pred for r in docs.select(language_labels.language_of(spark, F.col("text"), model)).collect()] == ["und", "und"]


def test_quality_gradients_and_held_out_accuracy(spark, prose):
    rows, sizes = quality_model.passage_features([prose(200, 1), "A! B! C!", None, ""])
    assert sizes.tolist() == [4, 1, 1, 1]
    model, labels = quality_model.QualityModel(), np.array([1.0, 0.0, 1.0, 0.0])
    loss = lambda: -np.mean(np.log(np.where(labels, model.forward(rows, sizes)[0], 1 - model.forward(rows, sizes)[0])))
    for name, gradient in model.gradients(rows, sizes, labels).items():
        weight = model.weights[name].reshape(-1)
        weight[0] += 1e-5
        above = loss()
        weight[0] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient.reshape(-1)[0], abs=1e-6), name
        weight[0] += 1e-5
    good, bad = [prose(150, i) for i in range(80)], [prose(100, i) + " BUY!! NOW!!" * 30 for i in range(80)]
    model = quality_model.train(*quality_model.passage_features(good[:40] + bad[:40]), [1] * 40 + [0] * 40)
    scores, _ = model.forward(*quality_model.passage_features(good[40:] + bad[40:]))
    assert (scores[:40] > 0.7).all() and (scores[40:] < 0.7).all()


def test_sample_has_the_lowest_hashes_of_each_label(spark):
    rows = spark.range(30_000).selectExpr("id AS doc_id", "CASE WHEN id % 500 = 0 THEN 'rare' WHEN id % 7 > 0 THEN 'hot' END AS label")
    rows = rows.unionByName(rows.where("doc_id < 50")).unionByName(spark.createDataFrame([(None, "hot")], "doc_id long, label string"))
    every = rows.where(~held_out(F.col("doc_id"))).where("label IS NOT NULL AND doc_id IS NOT NULL").distinct()
    want = {}
    for r in every.select("label", F.xxhash64("doc_id").alias("hash"), "doc_id").collect():
        want.setdefault(r.label, []).append((r.hash, r.doc_id))
    got = sorted((r.label, r.doc_id) for r in labelled_sample(rows, "label", 100).collect())
    assert got == sorted((label, d) for label, found in want.items() for _, d in sorted(found)[:100])


def test_texts_are_held_in_order_and_by_size():
    texts = ["ab", None, "", "é" * 9, "c", "d", "e"]
    held = list(in_memory(pa.array(texts, pa.string()), 3, 10))
    assert [t for part in held for t in part] == texts and [len(p) for p in held] == [3, 1, 3]


def test_quality_without_labels_keeps_all(spark, documents):
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    docs = documents(["a", None, ""])
    assert quality_model.accepted_documents(docs, labels).collect() == docs.collect()


def test_escape_is_reversible_and_hides_marks():
    for text in ("<|end|>", r"<\|end|>", r"a<\\|<|", "<", "|", "plain", "<|<|"):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_calls_hold_every_text_once():
    texts = ["abc", "", "x" * 50, "de", "f" * 9, "", ""]
    for most in (1, 5, 12, 1000):
        calls = [texts[call] for call in in_calls(texts, most)]
        assert sum(calls, []) == texts and all(len(c) == 1 or sum(map(len, c)) <= most for c in calls)
    assert list(in_calls([])) == []


def test_conversations_round_trip(spark):
    texts = ["Hi <|end|><|turn|>", " é漢 \n", "</s>[INST] ok", None, "", r"<\|text|>", "word " * 20_000]
    rows = [(c, t, role, text, "x") for c in (1, 2) for t, text in enumerate(texts) for role in ("user", "assistant")]
    rows += [(None, 0, "assistant", "no id", "x"), (3, None, None, "no role", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    formatted = {r.conv_id: r for r in format_conversations(table, BYTES).collect()}
    with open(BYTES, encoding="utf-8") as f:
        tokenizer = load_tokenizer(f.read())
    for conv in (1, 2):
        want = [(role, text or "") for text in texts for role in ("assistant", "user")]
        row = formatted[conv]
        assert read_turns(row.formatted) == want
        loss = read_loss_texts(tokenizer, np.array(row.token_ids), np.array(row.loss_mask))
        assert loss == [text for text in texts if text]
    assert read_turns(formatted[3].formatted) == [("", "no role")] and not any(formatted[3].loss_mask)
    digests = conversation_digests(format_conversations(table, BYTES), BYTES).collect()
    assert {r.conv_id: r.loss_chars for r in digests} == {None: 5, 1: sum(len(t or "") for t in texts), 2: sum(len(t or "") for t in texts), 3: 0}
    assert format_conversations(table.limit(0), BYTES).count() == 0
