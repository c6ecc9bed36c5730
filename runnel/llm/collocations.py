"""Mining the strongest collocations of every language, best first.

A phrase scores by how often its words stand together against how often its two
parts do. Phrases grow word by word. The count of a phrase bounds the score of
all that begins with it, so only prefixes that can still reach the best places
are grown: first those that can beat the score at the last place among phrases
of two words, and more of them as long as that leaves places open.

Counting runs over all texts. Filters of a fixed size tell the tasks which
phrases are worth counting. They may let others through, which are then
counted and judged like all, but never stop one that matters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress, islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from runnel.llm.shared import written
from runnel.llm.words import LOWER_BYTES
from runnel.session import ship_package
from runnel.sources.tables import read_table

#: Language of texts that name none.
UNKNOWN = "und"
#: A score is a share of this.
SCALE = 1_000_000
#: A phrase goes if a longer one has at least this share of its places, in percent.
COVERED = 50

_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z and maps what ends a piece of text to a line feed, and tabs to spaces.
_PIECES = bytes(0x0A if b in _BREAKS else 0x20 if b == 0x09 else LOWER_BYTES[b] for b in range(256))
#: Bits of a filter, as a power of two: 16 MB at any size of the corpus.
_FILTER_BITS = 27
#: Bits of one bitmap that Spark aggregates.
_BITMAP = 32768
#: Distinct phrases a task holds before it hands on their counts.
_HELD = 200_000

#: Parts in which the phrases of a language are ranked before all are.
PARTS = 64

_COUNTS = "lang string, phrase string, n long"


def tokens(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, with a line feed for each place that parts two pieces."""
    return list(filter(None, (text or "").encode().translate(_PIECES).replace(b"\n", b" \n ").split(b" ")))


def hashes(words: list[bytes], lang: str) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words, repeat(crc32(lang.encode()))), np.uint64, len(words))


def slots(hashed: np.ndarray, size: int) -> np.ndarray:
    """The bit that stands for the phrase of ``size`` words at each place of the words ``hashed``."""
    starts = max(0, len(hashed) - size + 1)
    joined = hashed[:starts]
    for i in range(1, size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + starts]
    return joined >> np.uint64(64 - _FILTER_BITS)


def phrase_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """Bits that are set for each ``lang, phrase``, built by Spark and of fixed size."""

    @F.arrow_udf("long")
    def slot(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for langs, texts in batches:
            yield pa.array([int(slots(hashes(p.encode().split(b" "), x), size)[0]) for x, p in zip(langs.to_pylist(), texts.to_pylist())], pa.int64())

    set_bits = phrases.select(slot("lang", "phrase").alias("slot"))
    maps = set_bits.groupBy(F.expr(f"slot div {_BITMAP}").alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP).alias("bits"))
    bits = np.zeros((2**_FILTER_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for row in maps.collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _held(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_counts(docs: DataFrame, size: int, filters: list[tuple[int, int, np.ndarray]], every: bool) -> DataFrame:
    """``lang, phrase, n`` for phrases of ``size`` words in ``docs`` of ``lang, text``.

    Each filter ``(offset, length, bits)`` looks at a part of the phrase; with
    ``every`` all of them have to let it through, else one is enough.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def wanted(words: list[bytes], lang: str) -> list[bool]:
        """The places where a phrase stands within one piece and passes the filters."""
        starts = len(words) - size + 1
        inside = np.fromiter(map(b"\n".__ne__, words), bool, len(words))
        whole = np.logical_and.reduce([inside[i : i + starts] for i in range(size)])
        if not shared.value:
            return whole.tolist()
        hashed = hashes(words, lang)
        slot = {length: slots(hashed, length) for length in {length for _, length, _ in shared.value}}
        passed = [_held(bits, slot[length][offset : offset + starts]) for offset, length, bits in shared.value]
        return (whole & (np.logical_and if every else np.logical_or).reduce(passed)).tolist()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)

        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                columns = [pa.array([lang] * len(found), pa.string()), pa.array([p.decode() for p in found], pa.string()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = tokens(text)
                if len(words) < size:
                    continue
                phrases = map(b" ".join, compress(zip(*(words[i:] for i in range(size))), wanted(words, lang)))
                while part := list(islice(phrases, _HELD)):
                    counts[lang].update(part)
                    if sum(map(len, counts.values())) > _HELD:
                        yield from handed_on()
        yield from handed_on()

    return docs.mapInArrow(counted, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def cut_score(a: str, left: str, right: str) -> Column:
    """``SCALE * a * a / (left * right)`` without its fraction; exact for counts below 10^14."""
    a, left, right = (f"CAST({c} AS DECIMAL(14, 0))" for c in (a, left, right))
    return F.expr(f"{a} * {a} * {SCALE} DIV ({left} * {right})")


def _with_count(phrases: DataFrame, counts: DataFrame, part: Column, name: str) -> DataFrame:
    """Add the count of a part of each phrase."""
    of = counts.select(F.col("lang").alias("of_lang"), F.col("phrase").alias("of_phrase"), F.col("n").alias(name))
    return phrases.join(of, (F.col("lang") == F.col("of_lang")) & (part == F.col("of_phrase"))).drop("of_lang", "of_phrase")


def _words(first: int, length: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def score_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases of two words with ``a, l, r, score`` and ``most``, a bound for all that begins with them."""
    parted = _with_count(_with_count(pairs, words, _words(1, 1), "l"), words, _words(2, 1), "r").withColumnRenamed("n", "a")
    return parted.withColumn("score", cut_score("a", "l", "r")).withColumn("most", F.expr(f"CAST(a AS DECIMAL(14, 0)) * {SCALE} DIV l"))


def score_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases of three words with ``a, l, r, score`` at the cut that scores lowest, the first among equals."""
    parted = triples
    for counts, part, name in ((words, _words(1, 1), "l1"), (pairs, _words(2, 2), "r1"), (pairs, _words(1, 2), "l2"), (words, _words(3, 1), "r2")):
        parted = _with_count(parted, counts, part, name)
    cuts = [F.struct(cut_score("n", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    return parted.withColumn("cut", F.least(*cuts)).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def first_places(phrases: DataFrame, places: int) -> DataFrame:
    """The first ``places`` phrases of each language, with their ``rank``.

    Parts of a language are ranked first, so the last task of even the largest one
    gets no more than ``PARTS`` times ``places`` rows.
    """
    by = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = phrases.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*by)))
    first = first.where(F.col("rank") <= places).drop("part")
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*by))).where(F.col("rank") <= places)


def collocations(docs: DataFrame, best: int = 2000, least: int = 10) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of two or three words of each language.

    ``a`` counts a phrase, ``l`` and ``r`` its parts at the cut that scores lowest,
    and ``n`` all words of the language. Phrases with fewer than ``least`` places
    are left out, as are those that mostly stand in a longer one. Equal scores are
    ordered by ``a``, then by phrase. Null texts are empty, texts without a
    language have the language ``UNKNOWN``, and repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    all_words = written(phrase_counts(docs, 1, [], every=True), "word-counts")
    words = all_words.where(F.col("n") >= least)
    frequent = phrase_filter(words, 1)
    pairs = written(phrase_counts(docs, 2, [(0, 1, frequent), (1, 1, frequent)], every=True).where(F.col("n") >= least), "pair-counts")
    scored = written(score_pairs(pairs, words), "scored-pairs")

    places = best
    while True:
        last = first_places(scored, places).groupBy("lang").agg(
            F.when(F.count("*") == places, F.min("score")).otherwise(0).alias("floor")
        )
        floors = written(last, "floors")
        open_pairs = scored.join(floors, "lang")
        strong = open_pairs.where("score >= floor")
        # Pairs in the best places are also judged by the phrases that end with them.
        grown = [(0, 2, phrase_filter(open_pairs.where("most >= floor"), 2)), (1, 2, phrase_filter(strong, 2))]
        triples = written(phrase_counts(docs, 3, grown, every=False).where(F.col("n") >= least), "triple-counts")

        within = triples.select("lang", "n", F.explode(F.array_distinct(F.array(_words(1, 2), _words(2, 2)))).alias("phrase"))
        longest = within.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        free = strong.join(longest, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * COVERED, F.lit(True)))
        long = score_triples(triples, pairs, words).join(floors, "lang").where("score >= floor")
        columns = ["lang", "phrase", "a", "l", "r", "score", "floor"]
        found = written(first_places(free.select(columns).unionByName(long.select(columns)), best), "ranked-phrases")
        settled = found.groupBy("lang").agg(F.count("*").alias("n"))
        if not floors.join(settled, "lang", "left").where((F.col("floor") > 0) & (F.coalesce("n", F.lit(0)) < best)).limit(1).count():
            break
        places *= 4
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
