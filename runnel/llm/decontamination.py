"""Finding passages of benchmarks in a corpus with a positional inverted index.

Every phrase is looked up by its rarest terms. The index stores where those
terms stand in the corpus. The list of a phrase's rarest term, shifted by the
term's offset, gives the places where the phrase could begin; the list of the
next rarest, shifted likewise, leaves few of them. Only in the documents still
open are the lists of the other terms intersected too. The index lies in the
shared folder; each task writes the lists of the documents it has read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.shared import written
from runnel.llm.words import words_of
from runnel.sources.tables import read_table

#: Follows the last word of every document; no word is a space.
END = " "


def document_key(doc_id: Column, text: Column) -> Column:
    """Identifies a document also where ids are null or repeated."""
    return F.struct(doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text"))


def benchmark_phrases(benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """``phrase, words`` for each distinct window of the items, and ``phrase, item_id``.

    An item of fewer words than ``window`` is one phrase, one without words none.
    """
    items = benchmark.select(F.col("item_id"), words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - F.lit(window - 1)))
    windows = written(items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words")), "windows")
    phrases = written(windows.select("words").distinct().select(F.monotonically_increasing_id().alias("phrase"), "words"), "phrases")
    named = windows.join(phrases, "words").select("phrase", "item_id").distinct()
    return phrases, named


def word_places(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The index: ``key, at, term`` for every place in ``docs`` of a word that a phrase has.

    Each document's words are followed by the mark ``END``, whose place is thus
    their number.
    """
    terms = phrases.select(F.explode("words").alias("term")).union(docs.sparkSession.range(1).select(F.lit(END))).distinct()
    words = F.concat(words_of(F.col("text")), F.array(F.lit(END)))
    keyed = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("key"), words.alias("words"))
    places = keyed.select("key", F.posexplode("words").alias("at", "term"))
    return written(places.join(written(terms, "terms"), "term", "left_semi").select("key", "at", "term"), "word-places")


def _meet(cells: DataFrame, lists: DataFrame, slack: int) -> DataFrame:
    """``cells`` whose ``term`` stands in ``lists`` no more than ``slack`` words from ``at``."""
    drift = F.explode(F.sequence(F.lit(-slack), F.lit(slack))) if slack else F.lit(0)
    cells = cells.withColumn("drift", drift).withColumn("at", F.col("at") + F.col("drift"))
    return cells.join(lists, ["key", "at", "term"])


def phrase_matches(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """``key, phrase, start, length, exact`` for every place of ``phrases`` in an ``index`` of their words.

    With ``slack`` above 0, words may stand up to so many places from where the
    phrase has them, seen from its rarest word; ``exact`` tells the phrase itself.
    """
    terms = phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "term"))
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    lookup = written(
        terms.join(counts, "term")
        .groupBy("phrase", "length")
        .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("ranked"))
        .where(F.size("ranked") == F.col("length")),  # a phrase with a word that no document has is nowhere
        "lookup",
    )
    ranked = lambda i: F.get("ranked", F.lit(i))
    rarest = lookup.select("phrase", ranked(0)["term"].alias("term"), ranked(0)["offset"].alias("offset"))
    starts = index.join(rarest, "term").select("key", "phrase", (F.col("at") - F.col("offset")).alias("start")).where("start >= 0")
    second = lookup.where("length > 1").select("phrase", ranked(1)["term"].alias("term"), ranked(1)["offset"].alias("offset"))
    lists = index.join(second.select("term").distinct(), "term", "left_semi")
    both = _meet(starts.join(second, "phrase").withColumn("at", F.col("start") + F.col("offset")), lists, slack)
    single = starts.join(lookup.where("length = 1").select("phrase"), "phrase")
    open_starts = written(both.select("key", "phrase", "start").distinct().unionByName(single), "open-starts")

    open_docs = written(open_starts.select("key").distinct(), "open-documents")
    lists = index.join(open_docs, "key", "left_semi")
    cells = open_starts.join(terms, "phrase").withColumn("at", F.col("start") + F.col("offset"))
    return (
        _meet(cells, lists, slack)
        .groupBy("key", "phrase", "start", "length", "offset")
        .agg(F.min(F.abs("drift")).alias("drift"))
        .groupBy("key", "phrase", "start", "length")
        .agg(F.count("*").alias("found"), F.max("drift").alias("drift"))
        .where("found = length")
        .select("key", "phrase", "start", "length", (F.col("drift") == 0).alias("exact"))
    )


def benchmark_places(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The index of ``docs``, the places of the benchmark's phrases in it, and the items of each phrase."""
    phrases, named = benchmark_phrases(benchmark, window)
    index = word_places(docs, phrases)
    return index, written(phrase_matches(index, phrases), "phrase-matches"), named


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``key, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the document's words inside any window of a benchmark item
    that it holds, and ``items`` lists those items by id, sorted as strings.
    Texts that are null or without words hold and are nothing. An item without
    an id marks words, but is not listed. Other columns of either table are ignored.
    """
    index, found, named = benchmark_places(docs, benchmark, window)
    inside = F.transform(F.collect_set(F.struct("start", "length")), lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    hits = found.groupBy("key").agg(F.size(F.array_distinct(F.flatten(inside))).alias("n_hit"))
    items = found.join(named, "phrase").groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (
        index.where(F.col("term") == END)
        .select("key", F.col("at").alias("n_words"))
        .join(written(hits.join(items, "key"), "hits"), "key", "left")
        .select("key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``key`` of each document that holds a full window of an item, or is mostly one shorter item.

    A short item, such as a one-word answer, also stands in texts that have
    nothing to do with the benchmark. It counts only if its places cover more
    than half of the document's words.
    """
    index, found, _ = benchmark_places(docs, benchmark, window)
    inside = F.transform(F.collect_set("start"), lambda start: F.sequence(start, start + F.col("length") - 1))
    covered = found.groupBy("key", "phrase", "length").agg(F.size(F.array_distinct(F.flatten(inside))).alias("covered"))
    full = covered.where(F.col("length") >= window).select("key")
    sizes = index.where(F.col("term") == END).select("key", F.col("at").alias("n_words"))
    short = covered.where(F.col("length") < window).join(sizes, "key").where(F.col("covered") * 2 > F.col("n_words"))
    return full.unionByName(short.select("key")).distinct()


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a 10-word window of a benchmark item, and the items."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "key.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
