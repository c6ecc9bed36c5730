"""Scoring text quality from labelled documents by attention over their passages.

Only whole documents have labels, yet often a few passages decide. Every
passage is encoded, a learned gate gives each of them a weight, and the
weighted mean of a document's passages is scored. Weights and scores are
learned together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.training import held_out, in_memory, labelled_sample
from runnel.session import ship_package
from runnel.sources.tables import read_table

#: Documents per label to learn from, passages of each, and words of a passage.
SAMPLE_DOCS, SAMPLE_PASSAGES, PASSAGE_WORDS = 500, 64, 64
HIDDEN = 24
#: Documents with at least this score are accepted.
ACCEPTED = 0.7
#: Passages whose bytes are counted at once.
_AT_ONCE = 2048


def _byte_kinds() -> np.ndarray:
    """Space, capital, small letter, digit, beyond ASCII, control; each punctuation mark is its own kind."""
    kinds, marks = np.zeros(256, np.int64), 6
    for b in range(256):
        c = chr(b)
        if b >= 0x80:
            kinds[b] = 4
        elif c == " ":
            kinds[b] = 0
        elif c.isalpha():
            kinds[b] = 1 if c.isupper() else 2
        elif c.isdigit():
            kinds[b] = 3
        elif not c.isprintable():
            kinds[b] = 5
        else:
            kinds[b], marks = marks, marks + 1
    return kinds


_KINDS = _byte_kinds()
N_KINDS = int(_KINDS.max()) + 1
#: Shares of the byte kinds, distinct words per word, word length, and how full the passage is.
WIDTH = N_KINDS + 3


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row per passage of all texts, and the number of passages of each text (1 at least)."""
    passages, shape, sizes = [], [], []
    for text in texts:
        words = (text or "").encode().split()
        for i in range(0, max(1, len(words)), PASSAGE_WORDS):
            part = words[i : i + PASSAGE_WORDS]
            passages.append(b" ".join(part))
            shape.append((len(set(part)), len(part)))
        sizes.append(max(1, -(-len(words) // PASSAGE_WORDS)))
    rows = np.zeros((len(passages), WIDTH), np.float32)
    lengths = np.array([len(p) for p in passages])
    for i in range(0, len(passages), _AT_ONCE):
        size = lengths[i : i + _AT_ONCE]
        kinds = _KINDS[np.frombuffer(b"".join(passages[i : i + _AT_ONCE]), np.uint8)]
        counts = np.bincount(np.repeat(np.arange(len(size)) * N_KINDS, size) + kinds, minlength=len(size) * N_KINDS)
        rows[i : i + _AT_ONCE, :N_KINDS] = np.sqrt(counts.reshape(-1, N_KINDS) / np.maximum(1, size)[:, None])
    distinct, words = np.array(shape, np.float32).reshape(-1, 2).T
    rows[:, N_KINDS] = distinct / np.maximum(1, words)
    rows[:, N_KINDS + 1] = np.log1p(lengths / np.maximum(1, words))
    rows[:, N_KINDS + 2] = words / PASSAGE_WORDS
    return rows, np.array(sizes, dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _per_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=0)


class QualityModel:
    """Encoder, gated attention and output weights; forward and gradient."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        scaled = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.spread = np.zeros(WIDTH), np.ones(WIDTH)
        self.weights = {
            "encode": scaled(WIDTH, HIDDEN), "encode_bias": np.zeros(HIDDEN), "look": scaled(HIDDEN, HIDDEN),
            "gate": scaled(HIDDEN, HIDDEN), "attend": scaled(HIDDEN), "score": scaled(HIDDEN), "bias": np.zeros(1),
        }

    def forward(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        x = (rows - self.mean) / self.spread
        coded = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(coded @ w["look"]), _sigmoid(coded @ w["gate"])
        raw = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
        attention = raw / np.repeat(_per_text(raw, sizes), sizes)
        whole = _per_text(attention[:, None] * coded, sizes)
        return _sigmoid(whole @ w["score"] + w["bias"]), (x, coded, look, gate, attention, whole)

    def gradients(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        scores, (x, coded, look, gate, attention, whole) = self.forward(rows, sizes)
        error = (scores - labels) / len(labels)
        to_whole = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        to_attention = (to_whole * coded).sum(axis=1)
        to_raw = attention * (to_attention - np.repeat(_per_text(attention * to_attention, sizes), sizes))
        to_look = to_raw[:, None] * w["attend"] * gate * (1 - look**2)
        to_gate = to_raw[:, None] * w["attend"] * look * gate * (1 - gate)
        to_coded = attention[:, None] * to_whole + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_input = to_coded * (1 - coded**2)
        return {
            "encode": x.T @ to_input, "encode_bias": to_input.sum(axis=0), "look": coded.T @ to_look, "gate": coded.T @ to_gate,
            "attend": (look * gate).T @ to_raw, "score": whole.T @ error, "bias": error.sum(keepdims=True),
        }


def train(rows: np.ndarray, sizes: np.ndarray, labels: list[int], steps: int = 250, rate: float = 0.02) -> QualityModel | None:
    """Fit the model to passages with Adam; None unless both labels occur."""
    if len(set(labels)) < 2:
        return None
    model, y = QualityModel(), np.array(labels, dtype=float)
    model.mean, model.spread = rows.mean(axis=0), rows.std(axis=0) + 0.02
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        for name, gradient in model.gradients(rows, sizes, y).items():
            gradient = gradient + 1e-5 * model.weights[name]
            first[name] = 0.9 * first[name] + 0.1 * gradient
            second[name] = 0.999 * second[name] + 0.001 * gradient**2
            model.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def sampled_passages(text: Column, most: int) -> Column:
    """The features of up to ``most`` passages of each text, spread evenly over it, as bytes."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for text in batch:
                rows, _ = passage_features([text.as_py()])
                found.append(rows[np.linspace(0, len(rows) - 1, min(most, len(rows))).astype(int)].tobytes())
            yield pa.array(found, pa.binary())

    return encoded(text)


def learn_quality(docs: DataFrame, labels: DataFrame, each: int = SAMPLE_DOCS, passages: int = SAMPLE_PASSAGES) -> QualityModel | None:
    """Train on up to ``each`` documents of either quality and ``passages`` passages of each.

    Only the passages' features reach the driver. Of several texts with one id, one is used.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(labels, "quality", each)
    one_each = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    found = one_each.select("doc_id", "quality", sampled_passages(F.col("text"), passages).alias("passages")).collect()
    found.sort(key=lambda r: (r.doc_id, r.quality))
    rows = np.frombuffer(b"".join(r.passages for r in found), np.float32).reshape(-1, WIDTH)
    return train(rows, np.array([len(r.passages) // (4 * WIDTH) for r in found], dtype=np.int64), [r.quality for r in found])


def quality_score(spark: SparkSession, text: Column, model: QualityModel | None) -> Column:
    """The score of each whole text, from 0 to 1; 0.5 for all without a model."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = shared.value
        for batch in batches:
            parts = [np.full(len(batch), 0.5)] if learned is None else [np.empty(0)]
            for texts in in_memory(batch, 256) if learned else ():
                parts.append(learned.forward(*passage_features(texts))[0])
            yield pa.array(np.concatenate(parts), pa.float64())

    return scored(text)


def accepted_documents(docs: DataFrame, labels: DataFrame, least: float = ACCEPTED) -> DataFrame:
    """The documents whose score is ``least`` or more, columns unchanged.

    Null and empty texts are scored as one empty passage. If ``labels`` do not
    hold both qualities, nothing can be learned and all documents stay.
    """
    model = learn_quality(docs, labels)
    if model is None:
        return docs
    return docs.where(quality_score(docs.sparkSession, docs["text"], model) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
