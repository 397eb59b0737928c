"""Cutting feeds into batches: by row count, or by whole groups in order of first appearance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.positions import with_positions


def batch_by_rows(df: DataFrame, size: int, start: int = 0, pos: str = "row_pos", name: str = "batch_id") -> DataFrame:
    """Consecutive batches of ``size`` rows counted from position ``start``; earlier rows are left out."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    return df.where(F.col(pos) >= start).withColumn(name, F.floor((F.col(pos) - F.lit(start)) / F.lit(size)).cast("long"))


def row_range(df: DataFrame, start: int = 0, stop: int | None = None, pos: str = "row_pos") -> DataFrame:
    """Rows with ``start <= pos < stop`` (``stop=None`` means to the end)."""
    cond = F.col(pos) >= start
    if stop is not None:
        cond = cond & (F.col(pos) < stop)
    return df.where(cond)


def keys_first_seen(df: DataFrame, key: str, pos: str = "row_pos", name: str = "group_seq") -> DataFrame:
    """Distinct keys numbered 0, 1, ... in order of first appearance, with first position and row count.

    The per-key aggregate is combined map-side, so a key holding a large share
    of rows costs one partial row per task before the shuffle.
    """
    groups = df.groupBy(key).agg(F.min(pos).alias("first_row_pos"), F.count(F.lit(1)).alias("n_lines"))
    # One row per key: pinning it once with a checkpoint is cheaper than recomputing the
    # aggregate for the positions, the batch ids and the join back.
    return with_positions(groups, [F.col("first_row_pos").asc()], name)


def batch_by_group(df: DataFrame, key: str, groups_per_batch: int, pos: str = "row_pos",
                   seq: str = "group_seq", name: str = "batch_id") -> DataFrame:
    """Put ``groups_per_batch`` whole groups in each batch, in order of first appearance.

    No group is split, so batch row counts vary. ``pos`` only has to order rows
    like file order (``line_no`` itself will do). Rows are matched to their
    group with a null-safe key join; a hot key's rows are spread by adaptive
    skew-join splitting rather than landing in one task.
    """
    if key not in df.columns:
        raise ValueError(f"group key column {key!r} is absent; columns are {df.columns}")
    if groups_per_batch <= 0:
        raise ValueError("groups per batch must be positive")
    groups = keys_first_seen(df.select(key, pos), key, pos, seq).select(
        F.col(key).alias("__gkey"), seq, F.floor(F.col(seq) / F.lit(groups_per_batch)).cast("long").alias(name)
    )
    return df.join(groups, df[key].eqNullSafe(groups["__gkey"]), "inner").drop("__gkey")


def group_rows(df: DataFrame, key: str, order: str, value: str | None = None, name: str = "rows") -> DataFrame:
    """Each key with its rows' ``value`` (default ``order``) listed in ``order`` order, scattered rows included."""
    value = value or order
    items = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(items, lambda s: s["v"]).alias(name))


def pack_batches(df: DataFrame, order: Sequence[str], value: str, batch: str = "batch_id",
                 name: str = "items", extra: Sequence[Column] = ()) -> DataFrame:
    """One row per batch: row count and its ``value`` items ordered by ``order`` columns.

    A packed batch is one row, so it must fit in a task: use it for batches of
    bounded size. Delivery streams batch members instead of packing them.
    """
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)], F.col(value).alias("v"))
    return df.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.transform(F.sort_array(F.collect_list(key)), lambda s: s["v"]).alias(name),
        *extra,
    )


def sort_nulls_first(df: DataFrame, key: Column, *tiebreak: Column | str) -> DataFrame:
    return df.orderBy(key.asc_nulls_first(), *tiebreak)


def sort_nulls_last(df: DataFrame, key: Column, *tiebreak: Column | str) -> DataFrame:
    return df.orderBy(key.asc_nulls_last(), *tiebreak)
