"""What a delivery result means: success, failure and the status text written beside a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_ws


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, with no zone shift."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts.cast("timestamp_ntz"))


def is_ok(status: Column | str) -> Column:
    """A result succeeds when its status is non-empty after trimming white space (null is not)."""
    return F.coalesce(trim_ws(_col(status)) != "", F.lit(False))


def is_failed(error: Column | str) -> Column:
    """A result fails when its error is non-null and non-empty."""
    e = _col(error)
    return F.coalesce(e != "", F.lit(False))


def status_text(status: Column | str, error: Column | str) -> Column:
    """Trimmed status when status is a non-empty string; else 'Error: ' and the error; else ''.

    A status made only of spaces is non-empty, so it gives '' even when an error is set.
    """
    s, e = _col(status), _col(error)
    return (
        F.when(s.isNotNull() & (s != ""), trim_ws(s))
        .when(e.isNotNull() & (e != ""), F.concat(F.lit("Error: "), e))
        .otherwise(F.lit(""))
    )


def latest_result_order(run_seq="run_seq", logged_at="logged_at", status="status", error="error") -> list[Column]:
    """Sort order that puts a row's current result first.

    Highest run, then latest recording, then a non-empty status before others,
    then the smallest status, then the smallest error, nulls last.
    """
    s = _col(status)
    return [
        _col(run_seq).desc_nulls_last(),
        _col(logged_at).desc_nulls_last(),
        F.when(s.isNotNull() & (s != ""), 0).otherwise(1).asc(),
        s.asc_nulls_last(),
        _col(error).asc_nulls_last(),
    ]


def latest_result_key(run_seq="run_seq", logged_at="logged_at", status="status", error="error") -> Column:
    """A struct whose minimum over a row's results is its current result (see ``latest_result_order``).

    Using ``min`` of this struct keeps the choice an ordinary, map-side combinable
    aggregate, also inside a streaming aggregation.
    """
    s, e = _col(status), _col(error)
    return F.struct(
        (-_col(run_seq).cast("long")).alias("neg_run"),
        (-micros_since_epoch(_col(logged_at))).alias("neg_logged"),
        F.when(s.isNotNull() & (s != ""), 0).otherwise(1).alias("status_rank"),
        s.isNull().alias("status_null"),
        s.alias("status"),
        e.isNull().alias("error_null"),
        e.alias("error"),
        _col(run_seq).alias("run_seq"),
    )
