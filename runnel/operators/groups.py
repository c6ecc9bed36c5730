"""Group each sequence's events until a value repeats.

Three readings of what survives a repeat, for the values of one key in
order:

* **drop through** the earlier copy: the next group keeps what followed the
  earlier copy. The group closed before a repeat at ``j`` is the maximal
  duplicate-free run ending at ``j - 1``, so these are the longest runs.
* **drop all**: a repeat starts a new group holding only the new event.
  With ``run_start`` known, a group starting at ``s`` ends just before
  ``nxt(s)``, the first position whose run start passes ``s``. Following
  ``s -> nxt(s)`` from position 1 is a chain over positions.
* **drop the copy** only: the group keeps every other member, so it holds
  every distinct value seen so far, ordered by last occurrence.

The drop-all chain is followed data-parallel, the way finite-state machines
are run in parallel: positions are cut into chunks; the chain enters a chunk
at one of its first ``M`` positions (``M`` = longest run, which bounds a
group), so each chunk first computes where the chain leaves it for every
possible entry; one small pass per key composes these transfer tables to
find each chunk's true entry; then every chunk emits its groups. No key's
events are processed in one task, and the per-key pass only sees
``chunks x M`` entries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.operators.patterns import longest_runs
from runnel.plans.sequence import sequence_positions
from runnel.session import reuse, ship_package

_CH = "_gchunk"
_INF = np.iinfo(np.int64).max
# Transfer-table exit of a chain that ends (its last group is the open one).
_ENDED = -1


def _key_fields(runs: DataFrame, keys: list[str]) -> list[T.StructField]:
    return [runs.schema[k] for k in keys]


def drop_through_groups(runs: DataFrame, keys: Sequence[str], chunk_rows: int = 65_536) -> DataFrame:
    """Groups under the drop-through reading: ``group_no, end_pos, closed, value``."""
    keys = list(keys)
    longest = longest_runs(runs, keys, value="value", chunk_rows=chunk_rows)
    numbered = sequence_positions(longest, keys, ["end_pos"])
    return numbered.select(
        *keys, F.col("pos").alias("group_no"), "end_pos", (~F.col("is_last")).alias("closed"), "value"
    )


def _chunk_frame(runs: DataFrame, keys: list[str], chunk: int, look: int) -> DataFrame:
    """Rows ``(keys, chunk, pos, run_start, value, own)`` with the first ``look``
    positions of each chunk copied into the chunk before it."""
    idx = F.col("pos") - 1
    c = F.floor(idx / F.lit(chunk))
    within = F.pmod(idx, F.lit(chunk))
    copies = F.array(
        F.struct(c.alias("c"), F.lit(True).alias("own")),
        F.when((within < F.lit(look)) & (c > 0), F.struct((c - 1).alias("c"), F.lit(False).alias("own"))),
    )
    return (
        runs.select(*keys, "pos", "run_start", "value")
        .withColumn("_copy", F.explode(F.filter(copies, lambda s: s.isNotNull())))
        .select(*keys, F.col("_copy.c").alias(_CH), "pos", "run_start", "value", F.col("_copy.own").alias("own"))
    )


def _empty(schema: T.StructType) -> pd.DataFrame:
    kinds = {T.LongType: "int64", T.BooleanType: "bool", T.StringType: "object"}
    return pd.DataFrame({f.name: pd.Series([], dtype=kinds.get(type(f.dataType), "object")) for f in schema.fields})


def _next_start(pos: np.ndarray, rs: np.ndarray, s: int) -> int:
    """First position whose run start passes ``s`` (``_INF`` when none is known)."""
    k = int(np.searchsorted(rs, s, side="right"))
    return int(pos[k]) if k < len(pos) else _INF


def scan_groups(df: DataFrame, group_cols: list[str], order_col: str, fn, schema: T.StructType) -> DataFrame:
    """Call ``fn(pdf)`` once per group, its rows sorted by ``order_col``.

    Rows are hash-partitioned by the group columns and sorted inside each
    partition, then scanned batch by batch with ``mapInPandas``; a group cut
    by a batch boundary is carried into the next batch. One Python call per
    Arrow batch instead of one per group.
    """
    names = [f.name for f in schema.fields]
    ordered = df.repartition(*group_cols).sortWithinPartitions(*group_cols, order_col)

    def run(batches):
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            keys = batch[group_cols]
            change = (keys != keys.shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(change).tolist() + [len(batch)]
            outs = []
            for lo, hi in zip(starts[:-2], starts[1:-1]):
                outs.append(fn(batch.iloc[lo:hi]))
            carry = batch.iloc[starts[-2] :].reset_index(drop=True)
            if outs:
                yield pd.concat(outs, ignore_index=True)[names]
        if carry is not None and not carry.empty:
            yield fn(carry)[names]

    return ordered.mapInPandas(run, schema)


def drop_all_groups(runs: DataFrame, keys: Sequence[str], chunk_rows: int = 65_536) -> DataFrame:
    """Groups under the drop-all reading: ``group_no, start_pos, end_pos, closed, value``."""
    keys = list(keys)
    spark = runs.sparkSession
    ship_package(spark)
    runs = reuse(runs)
    # Two scalars: the longest run (bounds a group) and the longest key.
    bounds = runs.agg(F.max(F.col("pos") - F.col("run_start") + 1).alias("m"), F.max("pos").alias("n")).first()
    m = max(1, int(bounds["m"] or 0))
    chunk = max(int(chunk_rows), m + 1)
    key_fields = _key_fields(runs, keys)
    if int(bounds["n"] or 0) <= chunk:
        return _single_chunk_groups(runs, keys, key_fields)
    sizes = runs.groupBy(*keys).agg(F.max("pos").alias("_n"))
    frame = reuse(_chunk_frame(runs, keys, chunk, m).join(sizes, keys))

    transfer_schema = T.StructType(
        [*key_fields, T.StructField(_CH, T.LongType()), T.StructField("entry", T.LongType()), T.StructField("exit", T.LongType())]
    )

    def transfer(pdf: pd.DataFrame) -> pd.DataFrame:
        pos = pdf["pos"].to_numpy(np.int64)
        rs = pdf["run_start"].to_numpy(np.int64)
        c = int(pdf[_CH].iloc[0])
        first, last = c * chunk + 1, (c + 1) * chunk
        rows, seen = [], {}
        for e in range(first, first + m):
            path, s = [], e
            while s <= last and s != _INF and s not in seen:
                path.append(s)
                s = _next_start(pos, rs, s)
            end = seen.get(s, s) if s <= last else s
            for p in path:
                seen[p] = end
            rows.append((e, end if end != _INF else _ENDED))
        out = pd.DataFrame(rows, columns=["entry", "exit"], dtype="int64")
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        out.insert(len(keys), _CH, c)
        return out

    # Only chunks followed by another chunk of the same key need a transfer
    # table; when every key fits in one chunk this stage is empty.
    inner = frame.filter(F.col("_n") > (F.col(_CH) + 1) * F.lit(chunk))
    transfers = scan_groups(inner, [*keys, _CH], "pos", transfer, transfer_schema)

    entry_schema = T.StructType([*key_fields, T.StructField(_CH, T.LongType()), T.StructField("entry", T.LongType())])

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        table = {(int(c), int(e)): int(x) for c, e, x in zip(pdf[_CH], pdf["entry"], pdf["exit"])}
        rows, entry = [], 1
        for c in sorted(set(int(c) for c in pdf[_CH])):
            entry = table.get((c, entry), _ENDED)
            if entry == _ENDED:
                break
            rows.append((c + 1, entry))
        out = pd.DataFrame(rows, columns=[_CH, "entry"], dtype="int64")
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out

    entries = transfers.groupBy(*keys).applyInPandas(compose, entry_schema)

    group_schema = T.StructType(
        [
            *key_fields,
            T.StructField("start_pos", T.LongType()),
            T.StructField("end_pos", T.LongType()),
            T.StructField("closed", T.BooleanType()),
            T.StructField("value", T.StringType()),
        ]
    )

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        c = int(pdf[_CH].iloc[0])
        entry = pdf["entry"].iloc[0]
        if c > 0 and pd.isna(entry):
            return _empty(group_schema)
        s = 1 if c == 0 else int(entry)
        pos = pdf["pos"].to_numpy(np.int64)
        rs = pdf["run_start"].to_numpy(np.int64)
        vals = pdf["value"].tolist()
        last = (c + 1) * chunk
        base = int(pos[0])
        out = []
        while s <= last and s != _INF and s - base < len(vals):
            nxt = _next_start(pos, rs, s)
            end = int(pos[-1]) if nxt == _INF else nxt - 1
            out.append((s, end, nxt != _INF, ":".join(vals[s - base : end - base + 1])))
            s = nxt
        res = pd.DataFrame(out, columns=["start_pos", "end_pos", "closed", "value"])
        if res.empty:
            return _empty(group_schema)
        for k in reversed(keys):
            res.insert(0, k, pdf[k].iloc[0])
        return res

    with_entry = frame.join(entries, [*keys, _CH], "left")
    groups = scan_groups(with_entry, [*keys, _CH], "pos", emit, group_schema)
    numbered = sequence_positions(groups, keys, ["start_pos"])
    return numbered.select(*keys, F.col("pos").alias("group_no"), "start_pos", "end_pos", "closed", "value")


def _single_chunk_groups(runs: DataFrame, keys: list[str], key_fields: list[T.StructField]) -> DataFrame:
    """Every key fits in one chunk: follow each key's chain in one scan and
    number its groups there."""
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("group_no", T.LongType()),
            T.StructField("start_pos", T.LongType()),
            T.StructField("end_pos", T.LongType()),
            T.StructField("closed", T.BooleanType()),
            T.StructField("value", T.StringType()),
        ]
    )

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pos = pdf["pos"].to_numpy(np.int64)
        rs = pdf["run_start"].to_numpy(np.int64)
        vals = pdf["value"].tolist()
        out, s, g = [], 1, 0
        while s != _INF and s <= len(vals):
            nxt = _next_start(pos, rs, s)
            end = len(vals) if nxt == _INF else nxt - 1
            g += 1
            out.append((g, s, end, nxt != _INF, ":".join(vals[s - 1 : end])))
            s = nxt
        res = pd.DataFrame(out, columns=["group_no", "start_pos", "end_pos", "closed", "value"])
        for k in reversed(keys):
            res.insert(0, k, pdf[k].iloc[0])
        return res

    return scan_groups(runs.select(*keys, "pos", "run_start", "value"), keys, "pos", chain, schema)


def drop_copy_groups(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups under the drop-the-copy reading: ``group_no, end_pos, closed, value``.

    The group is every distinct value seen so far, ordered by last
    occurrence, so a key cannot be cut into independent pieces. Rows are
    hash-partitioned by key, sorted by position inside each partition and
    streamed through one state machine per partition, batch by batch: the
    only state is the current key's member list, never the key's events.
    """
    keys = list(keys)
    ship_package(runs.sparkSession)
    schema = T.StructType(
        [
            *_key_fields(runs, keys),
            T.StructField("group_no", T.LongType()),
            T.StructField("end_pos", T.LongType()),
            T.StructField("closed", T.BooleanType()),
            T.StructField("value", T.StringType()),
        ]
    )
    names = [f.name for f in schema.fields]
    ordered = runs.select(*keys, "pos", "value").repartition(*keys).sortWithinPartitions(*keys, "pos")

    def run(batches):
        current, members, g, last = None, {}, 0, 0
        for batch in batches:
            out = []
            key_rows = zip(*[batch[k].tolist() for k in keys]) if keys else iter(())
            for key, pos, v in zip(key_rows, batch["pos"].tolist(), batch["value"].tolist()):
                if key != current:
                    if current is not None:
                        out.append((*current, g + 1, last, False, ":".join(members)))
                    current, members, g = key, {}, 0
                if v in members:
                    g += 1
                    out.append((*key, g, pos - 1, True, ":".join(members)))
                    del members[v]
                members[v] = None
                last = pos
            if out:
                yield pd.DataFrame(out, columns=names)
        if current is not None:
            yield pd.DataFrame([(*current, g + 1, last, False, ":".join(members))], columns=names)

    return ordered.mapInPandas(run, schema)
