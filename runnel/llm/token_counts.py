"""Counting tokens with a SentencePiece model, without keeping the tokens.

The model joins no piece across a single space between two other characters,
so a text may be split there and encoded in parts: the space that is dropped
comes back as the one the model puts before every text. Parts recur, so each
is encoded once and remembered while there is room.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import ship_package
from runnel.sources.tables import read_table

#: UTF-8 bytes (roughly) that one call of the encoder takes.
CALL_CHARS = 1 << 20
#: Parts whose lengths a worker remembers; longer parts are not remembered.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 64

#: The model writes a space as U+2581, so both count as one.
_SPACE = " ▁"
_SAFE = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")


def safe_parts(text: str) -> list[str]:
    """Split at every single space between two characters that are no spaces."""
    if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE.split(text)
    return text.split(" ") if text else []


def in_calls(parts: list[str], most: int = CALL_CHARS) -> Iterator[list[str]]:
    """Deal parts into lists of about equal size; a longer part gets a list of its own."""
    call, chars = [], 0
    for part in parts:
        if call and chars + len(part) > most:
            yield call
            call, chars = [], 0
        call.append(part)
        chars += len(part)
    if call:
        yield call


@lru_cache(maxsize=2)
def load_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of many texts."""
    import sentencepiece

    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        parted = [safe_parts(t) for t in texts]
        new = list({p for parts in parted for p in parts if p not in known})
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list({p for parts in parted for p in parts})
        for call in in_calls(new):
            known.update(zip(call, map(len, encode(call, num_threads=1))))
        counts = [sum(map(known.__getitem__, parts)) for parts in parted]
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                del known[part]
        return counts

    return count


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Tokens of each whole text, without begin, end or added tokens; 0 for null."""
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter(model.value)
        for batch in batches:
            yield pa.array(count([t or "" for t in batch.to_pylist()]), pa.int64())

    return counted(text)


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``limit`` tokens.

    Null and empty texts have none of either; repeated rows are counted one by one.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
