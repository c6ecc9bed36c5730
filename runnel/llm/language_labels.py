"""Naming the language of every word with a linear-chain conditional random field.

A word's affixes, letter n-grams and lexicon entries speak for languages; the
learned transitions say how readily a text switches between them. The
forward-backward algorithm combines both into probabilities for every word,
also in texts that mix languages. Training sequences are put together from
passages of several documents, so switches are learned too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.training import held_out, in_memory, labelled_sample
from runnel.session import ship_package
from runnel.sources.tables import read_table

#: Documents per language to learn from, and words taken from each.
SAMPLE_DOCS, SAMPLE_WORDS = 600, 60
FEATURES = 1 << 16
UNKNOWN = "und"
#: Words whose scores a worker remembers.
REMEMBERED = 500_000
#: Long texts are labelled in stretches, with words of context on both sides.
STRETCH, CONTEXT = 256, 16

#: Runs of letters; longer ones, as in text without spaces, are words piece by piece.
WORD = r"\p{L}{1,40}"
_LETTERS = regex.compile(WORD)


def language_words(text: str | None) -> list[str]:
    """Lower-case runs of letters, in pieces of up to 40."""
    return _LETTERS.findall((text or "").lower())


def word_features(word: str) -> list[int]:
    """Hashed features: the word, its first and last letters, and its n-grams."""
    padded = f"<{word}>"
    names = [word, padded[:3], padded[:4], padded[-3:], padded[-4:], *(padded[i : i + 3] for i in range(1, len(padded) - 3))]
    return [crc32(name.encode()) % FEATURES for name in names]


def chain_marginals(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word; forward-backward over many sequences at once.

    ``scores`` holds one row per word, sequence after sequence, of ``sizes``
    words each. The second result counts only what stands up to each word.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    lasting = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    switch = np.exp(transitions - transitions.max())
    forward = np.empty_like(local)
    for t, n in enumerate(lasting):
        at = starts[:n] + t
        now = local[at] if t == 0 else local[at] * (forward[at - 1] @ switch)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    marginals = forward.copy()
    behind = np.ones((len(sizes), scores.shape[1]))
    for t in range(len(lasting) - 2, -1, -1):
        n = lasting[t + 1]
        at = starts[:n] + t
        now = (behind[:n] * local[at + 1]) @ switch.T
        behind[:n] = now / now.sum(axis=1, keepdims=True)
        marginals[at] = forward[at] * behind[:n]
    return marginals / marginals.sum(axis=1, keepdims=True), forward


def expected_switches(forward: np.ndarray, marginals: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each language follows each other one, from words' ``forward`` and the next words' ``marginals``."""
    switch = np.exp(transitions - transitions.max())
    return switch * (forward.T @ (marginals / (forward @ switch)))


@dataclass
class LanguageModel:
    """Learned weights; ``lexicon`` holds, per known word, the language it speaks for."""

    languages: list[str]
    weights: np.ndarray
    lexicon: dict[str, int]
    lexicon_weights: np.ndarray
    transitions: np.ndarray
    places: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.scores = np.empty((0, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's score for every language; distinct words are scored once and remembered."""
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if len(self.places) + len(new) > REMEMBERED:
            self.places.clear()
            new = list(dict.fromkeys(words))
        if new:
            ids = [word_features(w) for w in new]
            starts = np.cumsum([0, *map(len, ids[:-1])])
            scores = np.add.reduceat(self.weights[[i for own in ids for i in own]], starts, axis=0)
            entry = np.array([self.lexicon.get(w, -1) for w in new])
            scores += np.where(entry[:, None] >= 0, self.lexicon_weights[entry], 0)
            kept = self.scores[: len(self.places)]
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.scores = np.concatenate([kept, scores])
        return self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def label_words(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each list of words, the probability of every language at every word."""
        stretches = [(i, at) for i, words in enumerate(texts) for at in range(0, len(words), STRETCH)]
        parts = [texts[i][max(0, at - CONTEXT) : at + STRETCH + CONTEXT] for i, at in stretches]
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        marginals, _ = chain_marginals(self.word_scores([w for p in parts for w in p]), sizes, self.transitions)
        found: list[list[np.ndarray]] = [[np.empty((0, len(self.languages)))] for _ in texts]
        for (i, at), part in zip(stretches, np.split(marginals, np.cumsum(sizes)[:-1])):
            found[i].append(part[min(at, CONTEXT) :][:STRETCH])
        return [np.concatenate(parts) for parts in found]

    def spans(self, marginals: np.ndarray) -> list[tuple[int, int, str, float]]:
        """Stretches of words in one language: first and last word, language and mean probability."""
        if not len(marginals) or not self.languages:
            return []
        labels = marginals.argmax(axis=1)
        starts = np.append(0, np.flatnonzero(np.diff(labels)) + 1)
        ends = np.append(starts[1:], len(labels))
        means = np.add.reduceat(marginals.max(axis=1), starts) / (ends - starts)
        names = [self.languages[i] for i in labels[starts]]
        return list(zip(starts.tolist(), (ends - 1).tolist(), names, np.minimum(means, 1.0).tolist()))


def main_language(spans: list[tuple[int, int, str, float]]) -> tuple[str, float]:
    """The language of most words, weighted by probability, and its share; unknown without spans."""
    if not spans:
        return UNKNOWN, 0.0
    weights: Counter = Counter()
    for first, last, name, probability in spans:
        weights[name] += (last - first + 1) * probability
    name = max(sorted(weights), key=weights.__getitem__)
    return name, min(1.0, weights[name] / (spans[-1][1] + 1))


def train(passages: list[tuple[str, list[str]]], steps: int = 200, batch: int = 64, length: int = 48, seed: int = 3) -> LanguageModel:
    """Learn from ``(language, words)`` by stochastic gradient ascent on the likelihood."""
    languages = sorted({language for language, words in passages if words})
    n = len(languages)
    by_language = [[words for language, words in passages if language == name and words] for name in languages]
    counts: dict[str, Counter] = defaultdict(Counter)
    for i, texts in enumerate(by_language):
        for words in texts:
            for word in set(words):
                counts[word][i] += 1
    lexicon = {w: c.most_common(1)[0][0] for w, c in counts.items() if c.total() >= 3 and c.most_common(1)[0][1] >= 0.8 * c.total()}
    model = LanguageModel(languages, np.zeros((FEATURES, n)), lexicon, np.zeros((n, n)), np.zeros((n, n)))
    if n < 2:
        return model
    draw = np.random.default_rng(seed)
    parameters = (model.weights, model.lexicon_weights, model.transitions)
    squares = [np.full_like(p, 1e-6) for p in parameters]
    features = {w: np.array(word_features(w)) for w in counts}
    for _ in range(steps):
        words, labels = [], []
        while len(words) < batch * length:  # pieces of 4 to 24 words, each of a random language
            i = int(draw.integers(n))
            text = by_language[i][int(draw.integers(len(by_language[i])))]
            at = int(draw.integers(len(text)))
            piece = text[at : at + int(draw.integers(4, 25))]
            words += piece
            labels += [i] * len(piece)
        words, labels = words[: batch * length], np.array(labels[: batch * length])
        ids = [features[w] for w in words]
        owner, ids = np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.concatenate(ids)
        entry = np.array([lexicon.get(w, -1) for w in words])
        scores = np.stack([np.bincount(owner, model.weights[ids, j], len(words)) for j in range(n)], axis=1)
        scores += np.where(entry[:, None] >= 0, model.lexicon_weights[entry], 0)
        marginals, forward = chain_marginals(scores, np.full(batch, length), model.transitions)
        error = np.eye(n)[labels] - marginals
        inner = np.arange(len(words)).reshape(batch, length)[:, :-1].ravel()
        seen = np.zeros((n, n))
        np.add.at(seen, (labels[inner], labels[inner + 1]), 1)
        gradients = (
            np.stack([np.bincount(ids, error[owner, j], FEATURES) for j in range(n)], axis=1),
            np.stack([error[entry == i].sum(axis=0) for i in range(n)]),
            seen - expected_switches(forward[inner], marginals[inner + 1], model.transitions),
        )
        for p, g, s in zip(parameters, gradients, squares):
            g = g / batch
            s += g * g
            p += 0.3 * g / np.sqrt(s)
    return model


def learn_languages(docs: DataFrame, each: int = SAMPLE_DOCS, words: int = SAMPLE_WORDS) -> LanguageModel:
    """Train on a passage from up to ``each`` documents of every language in ``docs``."""
    sample = labelled_sample(docs, "lang", each)
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size("tokens") - words)).cast("int") + 1
    rows = found.select("lang", "doc_id", tokens.alias("tokens")).select("lang", "doc_id", F.slice("tokens", start, words).alias("words"))
    return train([(r.lang, r.words or []) for r in sorted(rows.collect(), key=lambda r: (r.lang, r.doc_id))])


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of each whole text, and the ``spans`` of words they come from.

    Words are those of ``language_words``, counted from 0. Spans follow each
    other without gaps; a text without letters has none.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    span = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string()), ("probability", pa.float64())])

    @F.arrow_udf("lang_pred string, score double, spans array<struct<first_word: int, last_word: int, lang: string, probability: double>>")
    def named(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = shared.value
        for batch in batches:
            found = []
            for held in in_memory(batch, 512):
                texts = [language_words(t) for t in held]
                found += map(learned.spans, learned.label_words(texts) if learned.languages else [()] * len(texts))
            names, scores = zip(*map(main_language, found)) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(found, pa.list_(span))], ["lang_pred", "score", "spans"]
            )

    return named(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no document tells its language.
    """
    docs = read_table(spark, tables_dir, "documents")
    named = language_of(spark, F.col("text"), learn_languages(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), named.alias("named")).select(
        "doc_id", "held_out", "named.lang_pred", "named.score"
    )
