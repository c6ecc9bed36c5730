"""Rendering conversations for training, with a loss mask over the assistant's tokens.

Each turn is rendered as ``<|turn|>role<|text|>text<|end|>``. The three marks
are special tokens of their own, so no token crosses the edge of a text. Inside
roles and texts every ``<|`` gets a backslash between its two characters (and
one more where there are backslashes already), so no text can pose as a mark
and the original text can be read back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import ship_package

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Characters of conversations (roughly) that one call of the tokenizer takes.
CALL_CHARS = 1 << 19
FORMATTED = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where the assistant's texts lie in it, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens inside ``spans``; both lists are sorted."""
    at = np.array(offsets, dtype=np.int64).reshape(-1, 2)
    mask = np.zeros(len(at), dtype=bool)
    for start, end in spans:
        if start < end:
            mask[np.searchsorted(at[:, 1], start, side="right") : np.searchsorted(at[:, 0], end, side="left")] = True
    return mask


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """A tokenizer that knows the marks; it runs on the task's own core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in MARKS])
    return tokenizer


def in_calls(texts: list[str], most: int = CALL_CHARS) -> Iterator[slice]:
    """Cut texts into runs of about ``most`` characters; a longer text is a run of its own."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and chars + len(text) > most:
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if texts:
        yield slice(start, len(texts))


def _format(batches: Iterator[pd.DataFrame], definition) -> Iterator[pd.DataFrame]:
    tokenizer = load_tokenizer(definition.value)
    for batch in batches:
        rendered = [render([(t["role"] or "", t["text"] or "") for t in turns]) for turns in batch["turns"]]
        texts = [text for text, _ in rendered]
        for call in in_calls(texts):
            encoded = tokenizer.encode_batch(texts[call], add_special_tokens=False)
            yield pd.DataFrame({
                "conv_id": batch["conv_id"].iloc[call].to_numpy(),
                "formatted": texts[call],
                "token_ids": [np.array(e.ids, np.int32) for e in encoded],
                "loss_mask": [loss_mask(e.offsets, spans) for e, (_, spans) in zip(encoded, rendered[call])],
            })


def _definition(spark, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, token_ids, loss_mask``.

    Turns stand in the order of ``turn`` (null first), ties in that of role and
    text; repeated rows are turns of their own. Null roles and texts count as
    empty, and a null ``conv_id`` is a conversation like any other. An empty
    table gives an empty result; other columns are ignored.
    """
    ship_package(conversations.sparkSession)
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    definition = _definition(conversations.sparkSession, tokenizer_file)
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns)
    return whole.mapInPandas(partial(_format, definition=definition), FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [tuple(map(unescape, turn.removesuffix(END).split(TEXT))) for turn in formatted.split(TURN)[1:]]


def read_loss_texts(tokenizer, token_ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """What each unbroken run of tokens under the mask says."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    runs = [token_ids[a:b].tolist() for a, b in edges.reshape(-1, 2)]
    return [unescape(text) for text in tokenizer.decode_batch(runs, skip_special_tokens=False)] if runs else []


def _digest(batches: Iterator[pd.DataFrame], definition) -> Iterator[pd.DataFrame]:
    tokenizer = load_tokenizer(definition.value)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        turns = [read_turns(text) for text in batch["formatted"]]
        loss = ["".join(read_loss_texts(tokenizer, i, np.asarray(m, dtype=bool))) for i, m in zip(batch["token_ids"], batch["loss_mask"])]
        yield pd.DataFrame({
            "conv_id": batch["conv_id"],
            "n_turns": [len(t) for t in turns],
            "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
            "loss_chars": [len(text) for text in loss],
            "loss_sha256": [sha(text) for text in loss],
            "formatted_chars": [len(text) for text in batch["formatted"]],
        })


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the output alone."""
    definition = _definition(formatted.sparkSession, tokenizer_file)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInPandas(partial(_digest, definition=definition), schema)
