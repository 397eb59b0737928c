"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("type_code", "crm_person", "crm_client", "crm_address", "lead_client", "lead_person", "lead_service",
          "lead_note", "sale_order", "proposal_line", "load_result", "lead_client_later", "site_survey")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((str(k), norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, con, sql, columns=None):
    got = sorted(rows_of_spark(spark_df), key=sort_key)
    want = sorted(rows_of_duck(con, sql), key=sort_key)
    if columns is not None:
        assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\nonly in spark: {only_got}\nonly in sql: {only_want}")


def jobs_of(spark, run) -> int:
    """The number of Spark jobs that ``run()`` starts."""
    import uuid

    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted by a test")
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext.setLocalProperty("spark.job.description", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
