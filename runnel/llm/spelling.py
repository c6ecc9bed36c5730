"""Grouping spelling variants of words by an index of grams of variable length.

Every word of a corpus is cut into overlapping grams of 2 or 3 letters: the
longest of a dictionary that keeps 3-letter grams only where the 2 letters they
begin with are too frequent to tell words apart. One edit changes only grams
near it, so each word has a number of grams that stay whatever letter is edited.
Two words one edit apart share at least as many grams as either of them keeps.

Grams are ranked from rare to frequent. Words that must share ``t`` grams or
more meet in a merge of ``MERGED`` lists at a time (fewer where ``t`` is smaller)
of their rarest grams, and each meeting is verified. The dictionary and the
ranks hold only grams that a fixed share of all words have, so their size has a
bound that the corpus doesn't move.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from runnel.llm.shared import written
from runnel.llm.words import lower_ascii
from runnel.session import ship_package
from runnel.sources.tables import read_table

SHORTEST_GRAM, LONGEST_GRAM = 2, 3
#: A gram is frequent if more than one word in so many has it; 3-letter grams are kept from an eighth of that on.
FREQUENT = 1000
#: Lists merged at once.
MERGED = 3
#: The shortest words for which any edit leaves a gram as it is.
SHORTEST_WORD = 2 * LONGEST_GRAM - 2

#: Mark the begin and end of a word; no letters.
_BEGIN, _END = "^", "$"


class Grams:
    """Cuts words into grams, and tells which grams an edit may change."""

    def __init__(self, counts: dict[str, int], words: int) -> None:
        """``counts`` has the words with each gram, for grams in at least one word of ``8 * FREQUENT``."""
        self.counts = counts
        self.long = {g for g in counts if len(g) > SHORTEST_GRAM and counts.get(g[:-1], 0) * FREQUENT > words}
        inner = range(SHORTEST_GRAM, LONGEST_GRAM)
        self.begins = {g[:n] for g in self.long for n in inner if n < len(g)}
        self.ends = {g[-n:] for g in self.long for n in inner if n < len(g)}

    def cut(self, word: str) -> list[tuple[int, int]]:
        """Begin and end of the longest dictionary gram at each letter, without those inside an earlier one."""
        grams, reached = [], 0
        for at in range(len(word) - SHORTEST_GRAM + 1):
            end = at + SHORTEST_GRAM
            for longer in range(min(at + LONGEST_GRAM, len(word)), end, -1):
                if word[at:longer] in self.long:
                    end = longer
                    break
            if end > reached:
                grams.append((at, end))
                reached = end
        return grams

    def kept(self, word: str, grams: list[tuple[int, int]]) -> int:
        """The least number of ``grams`` that are also cut from a word one edit away.

        An edit leaves the letters before ``left`` and from ``right`` on. Of the
        grams on one side of it, those are lost that lie inside a longer gram
        which could reach across the edit.
        """
        least = len(grams)
        for left in range(1, len(word)):
            reach = range(max(0, left - LONGEST_GRAM + 1), left - SHORTEST_GRAM + 1)
            first = next((at for at in reach if word[at:left] in self.begins), len(word))
            before = sum(end <= left and at < first for at, end in grams)
            for right in {left, min(left + 1, len(word) - 1)}:
                reach = range(min(len(word), right + LONGEST_GRAM - 1), right + SHORTEST_GRAM - 1, -1)
                last = next((end for end in reach if word[right:end] in self.ends), 0)
                least = min(least, before + sum(at >= right and end > last for at, end in grams))
        return least

    def postings(self, word: str) -> list[int]:
        """Keys under which ``word`` meets all words one edit away that are no shorter than ``SHORTEST_WORD``.

        A pair shares as many grams as the word that keeps more has to keep. It
        meets by merges of that many lists, ``MERGED`` at most.
        """
        word = _BEGIN + word + _END
        cuts = self.cut(word)
        kept = self.kept(word, cuts)
        # Equal grams keep their order when an edit moves them, so equal ranks do no harm.
        ranked = [g for _, g, _ in sorted((self.counts.get(word[a:b], 0), word[a:b], a) for a, b in cuts)]
        keys = set()
        for merged in range(min(kept, MERGED), MERGED + 1):
            rarest = ranked[: len(ranked) - max(kept, merged) + merged]
            keys.update(xxh3_64_intdigest("\0".join(grams)) - 2**63 for grams in combinations(rarest, merged))
        return sorted(keys)


def gram_counts(words: DataFrame) -> tuple[dict[str, int], int]:
    """How many of the distinct ``word`` have each frequent gram, and the number of words.

    A word of ``n`` letters has fewer than ``2 n + 2`` grams, so no more than
    ``8 * FREQUENT * (2 n + 2)`` come back for words of ``n`` letters on average.
    """
    marked = F.concat(F.lit(_BEGIN), "word", F.lit(_END))
    starts = F.sequence(F.lit(1), F.length(marked) - F.lit(SHORTEST_GRAM - 1))
    sizes = range(SHORTEST_GRAM, LONGEST_GRAM + 1)
    # At the end of a word, longer windows are cut short and would repeat the last gram.
    grams = F.array_distinct(F.flatten(F.array(*[F.transform(starts, lambda at, n=n: F.substring(marked, at, F.lit(n))) for n in sizes])))
    total = words.count()
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return {r.gram: r.n for r in counts.where(F.col("n") * (8 * FREQUENT) >= total).collect()}, total


def gram_postings(spark: SparkSession, word: Column, grams: Grams) -> Column:
    """The keys of ``Grams.postings`` for each word."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast((grams.counts, grams.long, grams.begins, grams.ends))

    @F.arrow_udf("array<long>")
    def posted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Grams({}, 0)
        index.counts, index.long, index.begins, index.ends = shared.value
        for batch in batches:
            yield pa.array([index.postings(word) for word in batch.to_pylist()], pa.list_(pa.int64()))

    return posted(word)


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: each pair of ``word, n`` that one inserted, deleted or replaced letter tells apart, once.

    Words are distinct, not null and of at least ``SHORTEST_WORD`` letters.
    """
    spark = words.sparkSession
    keys = gram_postings(spark, F.col("word"), Grams(*gram_counts(words)))
    postings = written(words.select("word", "n", F.length("word").alias("size"), F.explode(keys).alias("key")), "gram-postings")
    a, b = postings.alias("a"), postings.alias("b")
    longer = F.col("b.size") - F.col("a.size")
    in_order = (longer == 1) | ((longer == 0) & (F.col("a.word") < F.col("b.word")))
    meet = (F.col("a.key") == F.col("b.key")) & in_order & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b.hint("merge"), meet)
    return pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("n_a"), F.col("b.word").alias("b"), F.col("b.n").alias("n_b")).distinct()


def followed(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where each chain of forms ends. There must be no cycles."""
    roots = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "roots")
    while roots.where("open").limit(1).count():
        on = roots.select(F.col("word").alias("via"), F.col("root").alias("next"))
        stepped = roots.join(on, F.col("root") == F.col("via"), "left")
        roots = written(stepped.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "roots")
    return roots.select("word", "root")


def spelling_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct ``word, n``.

    ``form`` is the most frequent word one edit away, the first by code points
    among equals, if it is at least ``times`` (2 or more) as frequent as the word;
    else null. ``root`` is where the chain of forms ends, the word itself if it
    has none. ``n_near`` counts all words one edit away.
    """
    words = written(words.select("word", F.col("n").cast("long").alias("n")), "counted-words")
    pairs = written(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= F.col("n") * times
    found = written(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def damaged_runs(docs: DataFrame, every: int = 97) -> DataFrame:
    """``word``: each run of Latin letters, with one letter missing in about one run in ``every``.

    Only A-Z are lower-cased. A CRC-32 of document id and run decides, so the same
    run is damaged alike in all of a document. A null id counts as an empty one.
    """
    runs = docs.select("doc_id", F.explode(F.split(lower_ascii(F.col("text")), "[^a-zÀ-ÿ]+")).alias("run")).where("run <> ''")
    hashed = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary"))
    at = (F.col("hash") % F.length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return runs.withColumn("hash", hashed).select(F.when(F.col("hash") % every == 0, cut).otherwise(F.col("run")).alias("word"))


def document_spellings(spark: SparkSession, tables_dir: str, letters: int = 5, times_seen: int = 3) -> DataFrame:
    """Spelling variants among the words of all documents, some of which have lost a letter.

    Words of at least ``letters`` letters that occur ``times_seen`` times or more
    take part. Null texts have no words; repeated rows count each time.
    """
    runs = damaged_runs(read_table(spark, tables_dir, "documents"))
    words = runs.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times_seen)
    return spelling_groups(words)
