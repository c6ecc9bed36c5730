"""Finding short licence notices, also with a few characters wrong.

A notice with at most ``k`` errors that is cut into ``k + 1`` pieces has one
piece without error. So the pieces are searched exactly, which is fast, and
only the surroundings of each place found are matched with the regex library's
bounded errors. Matches become spans of words; phrases that stand word for
word are counted as base places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.words import WORD_BYTES
from runnel.session import ship_package
from runnel.sources.tables import read_table


class Notice(NamedTuple):
    """A phrase in lower-case words, the label it stands for and the errors allowed."""

    phrase: str
    label: str
    errors: int
    base: bool = False


NOTICES = (
    Notice("cc by", "cc-by", 0, base=True),
    Notice("general public license", "gpl", 2, base=True),
    Notice("all rights reserved", "reserved", 2, base=True),
    Notice("licensed under the apache license", "apache", 3),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("dedicated to the public domain", "public-domain", 3),
)

SPAN = "struct<label: string, first_word: int, last_word: int, errors: int, base: boolean>"
FOUND = f"struct<n_words: long, spans: array<{SPAN}>>"


def exact_seeds(phrase: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces that make up the phrase, with where each begins."""
    n = errors + 1
    edges = [len(phrase) * i // n for i in range(n + 1)]
    return [(a, phrase[a:b]) for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=256)
def _prepared(notice: Notice):
    """Seeds as bytes, the exact pattern, and the one that allows the notice's errors."""
    phrase = regex.escape(notice.phrase, literal_spaces=True)
    exact = regex.compile(f"(?<= ){phrase}(?= )")
    near = regex.compile(f"(?e)(?<= )(?:{phrase}){{e<={notice.errors}}}(?= )") if notice.errors else None
    return [(at, seed.encode()) for at, seed in exact_seeds(notice.phrase, notice.errors)], exact, near


def matches(stretch: str, notice: Notice) -> Iterator[regex.Match]:
    """All exact places of the notice, and near ones in what lies between them."""
    _, exact, near = _prepared(notice)
    at = 0
    for match in exact.finditer(stretch):
        if near:
            yield from near.finditer(stretch, at, match.start())
        yield match
        at = match.end()
    if near:
        yield from near.finditer(stretch, at)


def near_seeds(line: bytes, notice: Notice) -> list[tuple[int, int]]:
    """Stretches of ``line`` around exact pieces of the notice, merged where they overlap."""
    seeds = _prepared(notice)[0]
    # An error can replace a short character by one of four bytes.
    room, size = 4 * notice.errors + 2, len(notice.phrase)
    places = []
    for offset, seed in seeds:
        at = line.find(seed)
        while at >= 0:
            places.append((max(0, at - offset - room), at - offset + size + room))
            at = line.find(seed, at + 1)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def notice_spans(text: str, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, list[dict]]:
    """Number of words in ``text``, and the notices in it as spans of words."""
    words = text.encode().translate(WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    spans, word_starts = [], None
    for notice in notices:
        for start, end in near_seeds(line, notice):
            # Whole characters only: step back to, and on to, the next space.
            start, end = line.rfind(b" ", 0, start + 1), line.find(b" ", min(end, len(line) - 1))
            stretch = line[max(start, 0) : end + 1].decode()
            for match in matches(stretch, notice):
                if word_starts is None:
                    word_starts = [0]
                    for word in words:
                        word_starts.append(word_starts[-1] + len(word) + 1)
                at = max(start, 0) + len(stretch[: match.start()].encode())
                to = at + len(match[0].encode())
                errors = sum(match.fuzzy_counts)
                spans.append({
                    "label": notice.label,
                    "first_word": bisect_right(word_starts, at - 1) - 1,
                    "last_word": bisect_right(word_starts, to - 2) - 1,
                    "errors": errors,
                    "base": notice.base and errors == 0,
                })
    return len(words), spans


def find_notices(spark: SparkSession, text: Column) -> Column:
    """``n_words`` and ``spans`` of each whole text; null counts as empty."""
    ship_package(spark)

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("errors", pa.int32()), ("base", pa.bool_())]))),
        ])
        for batch in batches:
            rows = (notice_spans(t.as_py() or "") for t in batch)
            yield pa.array([{"n_words": n, "spans": spans} for n, spans in rows], kind)

    return found(text)


def document_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document.

    ``n_base`` counts the base phrases word for word, ``labels`` also holds
    those of near matches and further notices. The score is 1 for a notice
    without error, less by a tenth for each error, and 0 without any notice.
    Texts without words have neither places nor labels.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", find_notices(spark, F.col("text")).alias("found"))
    base = F.filter("found.spans", lambda s: s["base"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"].cast("long"))
    best = F.array_min(F.transform("found.spans", lambda s: s["errors"]))
    return docs.select(
        "doc_id",
        "found.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("found.spans")).alias("labels"),
        F.coalesce(1 - best / 10, F.lit(0.0)).alias("score"),
        F.col("found.spans").alias("spans"),
    )
