"""Tumbling windows and ordered concatenation.

Windows are epoch-aligned ``[start, start + size)`` and only non-empty
windows produce rows. Concatenation keeps every item, in an explicit total
order, with no separator: ``listagg(value, '') WITHIN GROUP (ORDER BY ...)``.
Spark aggregates it partially on the map side and sorts each group once
when it finishes, instead of re-copying a growing string per item.

Concatenation is associative but not commutative, so results for fine
windows roll up into coarse ones by concatenating the partials in window
order (:func:`rollup_concat`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.functions.time import epoch_window_start, window_end


def _q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _sql_order(order: Sequence[str]) -> str:
    parts = []
    for o in order:
        desc = o.endswith(" DESC")
        name = o[: -len(" DESC")] if desc else o
        parts.append(_q(name) + (" DESC" if desc else ""))
    return ", ".join(parts)


def assign_window(df: DataFrame, time_col: str, seconds: int, prefix: str = "window") -> DataFrame:
    """Add ``<prefix>_start`` and ``<prefix>_end`` of the tumbling window of ``time_col``."""
    start = epoch_window_start(time_col, seconds)
    return df.withColumn(f"{prefix}_start", start).withColumn(
        f"{prefix}_end", window_end(F.col(f"{prefix}_start"), seconds)
    )


def ordered_concat_agg(value: str, order: Sequence[str]) -> Column:
    """Aggregate: the group's values joined with no separator, in ``order``.

    ``order`` lists column names (append `` DESC`` for descending). Null
    values add nothing; a group of only empty strings gives ''.
    """
    expr = f"listagg({_q(value)}, '') WITHIN GROUP (ORDER BY {_sql_order(order)})"
    return F.coalesce(F.expr(expr), F.lit(""))


def distinct_concat_aggs(value: str, order: Sequence[str]) -> tuple[Column, Column]:
    """Aggregates ``(n_items, value)`` over the group's distinct items.

    Items are ``order`` columns plus ``value``; identical items (redelivered
    copies) collapse in the set, which is sorted by the order columns and
    joined with no separator. Deduplicating inside the grouping saves the
    separate shuffle a distinct would need.
    """
    items = F.collect_set(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    ordered = F.array_sort(items)
    return (
        F.size(items).cast("long"),
        F.array_join(F.transform(ordered, lambda x: x["_v"]), ""),
    )


def window_concat(
    items: DataFrame,
    time_col: str,
    seconds: int,
    order: Sequence[str],
    keys: Sequence[str] = (),
    value: str = "value",
    distinct_items: bool = False,
) -> DataFrame:
    """One row per key and non-empty window: ``window_start``, ``window_end``,
    ``n_items`` and ``value``, the values concatenated in ``order``.

    Null values should be removed before; empty strings count as items.
    With ``distinct_items`` identical items count once (the order columns
    must then identify an item, as ``seq`` does).
    """
    keys = list(keys)
    w = assign_window(items, time_col, seconds)
    if distinct_items:
        n_items, text = distinct_concat_aggs(value, order)
        return w.groupBy(*keys, "window_start", "window_end").agg(n_items.alias("n_items"), text.alias("value"))
    return w.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_items"), ordered_concat_agg(value, order).alias("value")
    )


def window_counts(df: DataFrame, time_col: str, seconds: int, keys: Sequence[str] = (), name: str = "n_records") -> DataFrame:
    """Rows per key and non-empty tumbling window."""
    keys = list(keys)
    w = assign_window(df, time_col, seconds)
    return w.groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias(name))


def rollup_concat(partials: DataFrame, seconds: int, keys: Sequence[str] = ()) -> DataFrame:
    """Merge window results (``window_start``, ``n_items``, ``value``) into coarser windows.

    The partials of a coarse window are joined left to right in
    ``window_start`` order; ``n_items`` add up.
    """
    keys = list(keys)
    coarse = partials.withColumn("_coarse_start", epoch_window_start("window_start", seconds))
    return (
        coarse.groupBy(*keys, "_coarse_start")
        .agg(
            F.sum("n_items").cast("long").alias("n_items"),
            ordered_concat_agg("value", ["window_start"]).alias("value"),
        )
        .select(
            *keys,
            F.col("_coarse_start").alias("window_start"),
            window_end(F.col("_coarse_start"), seconds).alias("window_end"),
            "n_items",
            "value",
        )
    )
