"""Near-duplicate documents by the similarity of their word shingles.

A document's shingles give a MinHash signature of 64 values. Documents are
posted under each pair of coordinate and value, and two documents with at
least ``matches_needed`` postings in common are candidates. As in any search
for a minimum overlap, only the rarest postings of each document, its prefix,
need to be joined: whoever has enough in common meets there. The remaining,
longer lists are skipped, and their collisions counted for candidates alone.
Candidates are linked if their full shingle sets are similar enough.

Groups of copies would make long posting lists, and all pairs of a list are
never formed. Documents with equal shingle sets are one class from the start.
The members of a list are compared with its smallest one, which connects most
groups. Documents made from one template are often similar to some of their
kind only: for what is still apart, a few members are drawn by hash, others in
each list, and so many draws connect nearly all of them. Each time only the
closest by signature have their full sets compared, so these pairs grow with the
documents, however large a group is. The rest meets by its rarest shingles, with
the same prefix rule on the sets themselves, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from runnel.llm.components import connected_components
from runnel.llm.shared import written
from runnel.llm.words import LOWER_BYTES
from runnel.session import ship_package
from runnel.sources.tables import read_table

COORDINATES = 64
#: Chance that a pair exactly at the similarity bound has too few matches to be found.
MISS = 1e-6
#: Members of each posting list that those in other components are compared with.
DRAWN = 3
#: How many of them have their full sets compared with a document's: those with the most similar signatures.
CLOSEST = 2
_SHINGLE_MIX = np.uint64(0x9E3779B97F4A7C15)


def matches_needed(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most matches to ask for so that similar pairs fall short with chance ``miss`` at most."""
    chance, n = 0.0, 0
    while n < coordinates:
        chance += comb(coordinates, n) * similarity**n * (1 - similarity) ** (coordinates - n)
        if chance > miss:
            break
        n += 1
    return max(1, n)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; all words as one if there are fewer."""
    words = (text or "").encode().translate(LOWER_BYTES).split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(words_each, len(words))
    joined = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        joined = _mixed(joined * _SHINGLE_MIX + hashed[i : i + len(joined)])
    return np.unique(joined)


@lru_cache(maxsize=4)
def _multipliers(coordinates: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, (coordinates, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest hash of the set under each of ``coordinates`` hash functions, as 32-bit values."""
    least = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(shingles), 4096):
            part = shingles[None, start : start + 4096] * _multipliers(coordinates)
            np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1), out=least)
    return (_mixed(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(text: Column, words_each: int, coordinates: int = COORDINATES) -> Column:
    """``n_shingles``, a digest of the whole set (null for an empty one) and its signature."""

    @F.arrow_udf("n_shingles long, set_key binary, signature array<int>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = (shingle_set(t.as_py(), words_each) for t in batch)
            rows = [(len(s), xxh3_128_digest(s.tobytes()) if len(s) else None, signature(s, coordinates) if len(s) else None) for s in sets]
            n, keys, values = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.list_(pa.int32()))],
                ["n_shingles", "set_key", "signature"],
            )

    return signed(text)


def shingle_sets(text: Column, words_each: int) -> Column:
    """The full shingle set of each text."""

    @F.arrow_udf("array<long>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_set(t.as_py(), words_each).view(np.int64) for t in batch], pa.list_(pa.int64()))

    return listed(text)


def shared_by_rarity(postings: DataFrame) -> DataFrame:
    """``id, ranked``: for each id of ``posting, id`` its postings that others share, rarest first."""
    counts = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1").withColumnRenamed("posting", "of")
    shared = postings.join(written(counts, "shared-postings"), F.col("posting") == F.col("of"))
    return shared.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("ranked"))


def prefix_postings(classes: DataFrame, needed: int, coordinates: int = COORDINATES) -> DataFrame:
    """``posting, id``: the rarest postings of each class of ``id, signature`` that others share.

    Postings of one class alone count towards the prefix but need no join.
    """
    postings = classes.select("id", F.posexplode("signature").alias("coordinate", "value")).select(
        "id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("posting")
    )
    # Of the first (coordinates - needed + 1) postings, those of this class alone come first.
    length = F.size("ranked") - F.lit(needed - 1)
    ranked = shared_by_rarity(postings).where(length > 0)
    return ranked.select(F.explode(F.slice("ranked", 1, length)).alias("x"), "id").select("x.posting", "id")


def pairs_with(few: list[Column], postings: DataFrame, classes: DataFrame, needed: int) -> DataFrame:
    """Pairs ``a, b`` of each document with the ``CLOSEST`` ones among ``few`` members of its posting lists.

    The closest have the most matches with its signature, and ``needed`` at least.
    Members of its own component do not count. ``postings`` has ``posting, id, component``;
    ``few`` picks from its structs ``member`` of id, component and signature.
    """
    signed = postings.join(classes.select("id", "signature"), "id")
    signed = signed.select("posting", F.struct("id", "component", "signature").alias("member"))
    picked = signed.groupBy("posting").agg(F.array_distinct(F.array(*few)).alias("few")).withColumnRenamed("posting", "of")
    met = signed.join(written(picked, "few-members"), F.col("posting") == F.col("of")).select("member", F.explode("few").alias("other"))
    matches = F.size(F.filter(F.zip_with("member.signature", "other.signature", lambda x, y: x == y), lambda same: same))
    met = met.where("member.component <> other.component").select("member.id", F.struct((-matches).alias("order"), "other.id").alias("other"))
    nearest = met.where(F.col("other.order") <= -needed).groupBy("id").agg(F.sort_array(F.collect_set("other"))["id"].alias("nearest"))
    pairs = nearest.select("id", F.explode(F.slice("nearest", 1, CLOSEST)).alias("other"))
    return pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()


def lists_apart(postings: DataFrame, links: DataFrame) -> DataFrame:
    """``posting, id, component`` of the lists whose members ``links`` leave in several components."""
    found = connected_components(links)
    placed = written(
        postings.join(found, F.col("id") == F.col("node"), "left").select("posting", "id", F.coalesce(found["component"], "id").alias("component")),
        "placed",
    )
    mixed = placed.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return written(placed.join(written(mixed.select("posting"), "mixed"), "posting", "left_semi"), "lists-apart")


def with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both members to pairs ``a, b``."""
    side = lambda x: rows.select(F.col("id").alias(x), F.col(column).alias(f"{column}_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = both * 100 >= (F.size("shingles_a") + F.size("shingles_b") - both) * percent
    return with_both(pairs, sets, "shingles").where(similar).select("a", "b")


def pairs_apart(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``id, component`` in different components that may be similar by size and rarest shingles.

    The smaller set of a similar pair shares one of its first
    ``size - 2p/(1+p) size + 1`` shingles, rarest first, with the first
    ``size - p size + 1`` of the larger one.
    """
    shingles = sets.join(apart.select("id"), "id", "left_semi").select("id", F.explode("shingles").alias("posting"))
    sizes = sets.select("id", F.size("shingles").alias("size")).join(apart, "id")
    ranked = shared_by_rarity(shingles).join(sizes, "id")
    alone = F.col("size") - F.size("ranked")
    places = ranked.select("id", "component", "size", alone.alias("alone"), F.posexplode("ranked").alias("at", "x")).select(
        "id", "component", "size", (F.col("alone") + F.col("at")).alias("at"), "x.posting"
    )
    prefix = written(places.where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * percent / 100)), "set-prefixes")
    small = prefix.where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * 2 * percent / (100 + percent))).alias("s")
    s, l = (lambda c: F.col(f"s.{c}")), (lambda c: F.col(f"l.{c}"))
    in_order = (s("size") < l("size")) | ((s("size") == l("size")) & (s("id") < l("id")))
    most = F.least(s("size") - s("at"), l("size") - l("at"))  # what the sets can share from here on
    enough = most * (100 + percent) >= (s("size") + l("size")) * percent
    meet = (s("posting") == l("posting")) & (s("component") != l("component")) & in_order & enough
    left = F.least(s("size") - s("at"), l("size") - l("at")) - 1  # ... and beyond this shingle
    met = small.join(prefix.alias("l"), meet).groupBy(s("id").alias("a"), l("id").alias("b"))
    # Both sets list their shingles in one order, so all they share up to the last meeting has been counted.
    found = met.agg((F.count("*") + F.min(left)).alias("most"), F.first(s("size") + l("size")).alias("sizes"))
    return found.where(F.col("most") * (100 + percent) >= F.col("sizes") * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked if the shingles they share are at least ``percent`` of
    all that either has; a component is named after its smallest ``doc_id``.
    Texts without words, and null ones, are linked with nothing. Rows with the
    same ``doc_id`` count as one document if their texts have equal sets, and a
    null ``doc_id`` is never linked. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    needed = matches_needed(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = written(docs.select("id", signatures(F.col("text"), words_each).alias("s")).select("id", "s.*"), "signatures")
    known = signed.where("set_key IS NOT NULL AND id IS NOT NULL")
    classes = written(known.groupBy("set_key").agg(F.min("id").alias("id"), F.any_value("signature").alias("signature")), "classes")
    postings = written(prefix_postings(classes, needed), "postings")

    # Like the text, the list of candidates grows with the corpus: never broadcast it.
    candidates = written(postings.select("id").distinct(), "candidates")
    texts = docs.join(candidates.hint("merge"), "id", "left_semi")
    sets = written(texts.select("id", shingle_sets(F.col("text"), words_each).alias("shingles")), "shingle-sets")

    def similar(few: list[Column], postings: DataFrame) -> DataFrame:
        return confirmed(pairs_with(few, postings, classes, needed), sets, percent)

    links = written(similar([F.min("member")], postings.withColumn("component", F.col("id"))), "links")
    lists = lists_apart(postings, links)
    drawn = [F.min_by("member", F.xxhash64("member.id", "posting", F.lit(i))) for i in range(DRAWN)]
    links = written(links.unionByName(similar(drawn, lists)), "links")
    apart = written(lists_apart(lists.drop("component"), links).select("id", "component").distinct(), "apart")
    more = confirmed(pairs_apart(apart, sets, percent), sets, percent)

    component = written(connected_components(links.unionByName(more)), "components")
    members = written(
        classes.join(component, F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("component_id")), "members"
    )
    return signed.join(members, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component under 3-word shingles and a similarity of 0.85, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), words_each=3, percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
