"""Shared pieces of the named jobs: table access and SQL text fragments for the DuckDB checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.rules import (
    COMPANY_TYPES,
    COUNTRY_ALIASES,
    EXCLUDED_CLIENT_IDS,
    PROPERTY_OVERRIDE_IDS,
    PROPERTY_TYPE_RECODES,
    PROPERTY_TYPES,
    branch_map,
    key_set,
)
from ledgerline.functions.text import MISSING_TOKENS, WHITESPACE
from ledgerline.session import new_output_path
from ledgerline.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as a new Parquet table at ``path`` and read back, so that later steps never run it again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new table in the shared work folder."""
    return written(df, new_output_path(df.sparkSession, name))


def sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sql_list(values) -> str:
    return "(" + ", ".join(sql_str(v) for v in values) + ")"


# SQL fragments (DuckDB dialect) that mirror the Column functions, used by the SQL checks.
WS_SQL = sql_str(WHITESPACE)
TOKENS_SQL = sql_list(MISSING_TOKENS)
OVERRIDES_SQL = sql_list(PROPERTY_OVERRIDE_IDS)
EXCLUDED_SQL = sql_list(EXCLUDED_CLIENT_IDS)
COMPANY_KEYS_SQL = sql_list(key_set(COMPANY_TYPES))
PROPERTY_KEYS_SQL = sql_list(key_set(PROPERTY_TYPES))


# Control characters the transport rejects, as a DuckDB regular expression literal.
CTRL_SQL_PATTERN = r"'[\x00-\x08\x0B\x0C\x0E-\x1F]'"


def mkey(expr: str) -> str:
    return f"lower(rtrim({expr}, ' '))"


def trim_ws_sql(expr: str) -> str:
    return f"trim({expr}, {WS_SQL})"


def case_map_sql(expr: str, branches) -> str:
    whens = " ".join(f"WHEN {mkey(expr)} = {sql_str(k)} THEN {sql_str(v)}" for k, v in branch_map(branches).items())
    return f"CASE {whens} ELSE {expr} END"


def recode_sql(expr: str) -> str:
    return case_map_sql(expr, PROPERTY_TYPE_RECODES)


def country_sql(expr: str) -> str:
    return case_map_sql(expr, COUNTRY_ALIASES)


def ok_sql(s: str = "status") -> str:
    return f"coalesce({trim_ws_sql(s)} <> '', false)"


def failed_sql(e: str = "error") -> str:
    return f"coalesce({e} <> '', false)"


def status_text_sql(s: str = "status", e: str = "error") -> str:
    return (f"CASE WHEN {s} IS NOT NULL AND {s} <> '' THEN {trim_ws_sql(s)} "
            f"WHEN {e} IS NOT NULL AND {e} <> '' THEN 'Error: ' || {e} ELSE '' END")
