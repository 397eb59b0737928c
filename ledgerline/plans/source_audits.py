"""Audits of the CRM source tables, run before the export to find what the migration would lose."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.rules import PROPERTY_OVERRIDE_IDS, PROPERTY_TYPE_RECODES, recode
from ledgerline.functions.text import match_key
from ledgerline.operators.conform import CLIENT_LOOKUPS, LEAD_SOURCE, client_class, live_client_condition
from ledgerline.plans.common import recode_sql, table
from ledgerline.plans.export import (
    CLASS_CASE_SQL,
    CLIENT_TYPED_SQL,
    LIVE_SQL,
    with_type_name,
)


def property_type_recode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each raw property type, its recoded target, how many clients have it and how many of those are live properties."""
    clients = table(spark, root, "crm_client").select(
        "client_id", "number_of_rooms", "type_property_id", "is_parent_company", "is_deleted", "is_prospect",
        "is_admin_company")
    type_code = table(spark, root, "type_code")
    client_id, type_name = F.col("client_id"), F.col("type_property_name")
    is_property = client_class(client_id, F.col("number_of_rooms"), type_name, F.col("is_parent_company"), PROPERTY_OVERRIDE_IDS) == "Property"
    return with_type_name(clients, type_code).groupBy(type_name.alias("raw_type")).agg(
        F.count(F.lit(1)).alias("n_clients"),
        F.count_if(live_client_condition(client_id, type_name) & is_property).alias("n_live_property"),
    ).select("raw_type", recode(F.col("raw_type"), PROPERTY_TYPE_RECODES).alias("property_type"), "n_clients",
             "n_live_property")


PROPERTY_TYPE_RECODE_AUDIT_SQL = f"""WITH {CLIENT_TYPED_SQL}
SELECT t AS raw_type, {recode_sql('t')} AS property_type, count(*)::BIGINT AS n_clients,
  sum(CASE WHEN {LIVE_SQL} AND {CLASS_CASE_SQL} = 'Property' THEN 1 ELSE 0 END)::BIGINT AS n_live_property
FROM c GROUP BY t"""


def match_key_types(spark: SparkSession, root: str) -> DataFrame:
    """Property type labels the source database treats as equal, their ids and how many clients use them."""
    types = (table(spark, root, "type_code").where(F.col("lookup") == "property").where(F.col("type_name").isNotNull())
             .select("type_id", match_key("type_name").alias("match_key")))
    groups = types.groupBy("match_key").agg(F.array_sort(F.collect_list("type_id")).alias("type_ids"))
    pairs = types.where(F.col("type_id").isNotNull()).distinct()
    clients = table(spark, root, "crm_client").select("type_property_id")
    counts = clients.join(pairs, clients["type_property_id"] == pairs["type_id"]).groupBy("match_key").agg(
        F.count(F.lit(1)).alias("n_clients"))
    return groups.join(counts, "match_key", "left").select(
        "match_key", "type_ids", F.coalesce("n_clients", F.lit(0)).cast("long").alias("n_clients"))


MATCH_KEY_TYPES_SQL = """WITH t AS (SELECT type_id, lower(rtrim(type_name, ' ')) AS match_key FROM type_code
  WHERE lookup = 'property' AND type_name IS NOT NULL),
g AS (SELECT match_key, list_sort(list(type_id)) AS type_ids FROM t GROUP BY match_key),
p AS (SELECT DISTINCT match_key, type_id FROM t WHERE type_id IS NOT NULL),
n AS (SELECT p.match_key, count(*) AS n_clients FROM crm_client c JOIN p ON c.type_property_id = p.type_id GROUP BY p.match_key)
SELECT g.match_key, g.type_ids, coalesce(n.n_clients, 0)::BIGINT AS n_clients FROM g LEFT JOIN n USING (match_key)"""


def dangling_codes_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lookup codes used by clients that match no lookup value, per code column, with client counts.

    The client table is read once: its code columns are unpivoted into
    (column, lookup, code) rows and counted; only the counts are joined with the known codes.
    """
    code_col, lead_lookup = LEAD_SOURCE
    specs = [(c, lk) for c, lk, _ in CLIENT_LOOKUPS] + [(code_col, lead_lookup + ":old")]
    clients = table(spark, root, "crm_client").select(*[c for c, _ in specs])
    entries = F.array(*[F.struct(F.lit(c).alias("code_column"), F.lit(lk).alias("lookup_key"), F.col(c).alias("code"))
                        for c, lk in specs])
    used = clients.select(F.explode(entries).alias("e")).select("e.*").where(F.col("code").isNotNull())
    type_code = table(spark, root, "type_code")
    known = type_code.select(F.col("lookup").alias("lookup_key"), F.col("type_id").alias("code")).unionByName(
        type_code.where(F.col("lookup") == lead_lookup).select(
            F.lit(lead_lookup + ":old").alias("lookup_key"), F.col("old_type_id").alias("code"))
    ).where(F.col("code").isNotNull()).distinct()
    counts = used.groupBy("code_column", "lookup_key", "code").agg(F.count(F.lit(1)).alias("n_clients"))
    return counts.join(known, ["lookup_key", "code"], "left_anti").select("code_column", "code", "n_clients")


def _dangling_sql():
    parts = []
    for c, lk, _ in CLIENT_LOOKUPS:
        parts.append(f"SELECT '{c}' AS code_column, {c} AS code, count(*)::BIGINT AS n_clients FROM crm_client "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT type_id FROM type_code WHERE lookup = '{lk}' "
                     f"AND type_id IS NOT NULL) GROUP BY {c}")
    c, lk = LEAD_SOURCE
    parts.append(f"SELECT '{c}' AS code_column, {c} AS code, count(*)::BIGINT AS n_clients FROM crm_client "
                 f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT old_type_id FROM type_code WHERE lookup = '{lk}' "
                 f"AND old_type_id IS NOT NULL) GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


DANGLING_CODES_AUDIT_SQL = _dangling_sql()

# Key columns of the source tables that the export relies on being unique and present.
SOURCE_KEYS = (("crm_client", "client_id"), ("crm_address", "address_id"), ("crm_person", "person_id"),
               ("type_code", "type_id"))


def key_report(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Rows, null keys, distinct keys and keys occurring more than once in one key column."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.sum("__n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("__n"))), F.lit(0)).alias("n_null_keys"),
        F.count(column).alias("n_distinct_keys"),
        F.count(F.when(F.col(column).isNotNull() & (F.col("__n") > 1), 1)).alias("n_repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
             F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
             F.col("n_null_keys").cast("long").alias("n_null_keys"),
             F.col("n_distinct_keys").cast("long").alias("n_distinct_keys"),
             F.col("n_repeated_keys").cast("long").alias("n_repeated_keys"))


def source_key_validation(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated identifiers in each source key column."""
    reports = [key_report(table(spark, root, t).select(c), t, c) for t, c in SOURCE_KEYS]
    return reduce(DataFrame.unionByName, reports)


class SourceKeyError(ValueError):
    """A source key column holds nulls or repeats, so the export would drop or multiply rows."""


def validate_source_keys(spark: SparkSession, root: str, keys: Sequence[tuple[str, str]] = SOURCE_KEYS) -> None:
    """Raise ``SourceKeyError`` when any of the key columns (table, column) has null or repeated values."""
    # All tables are counted together: one grouping by key and one small sum, however many tables there are.
    values = reduce(DataFrame.union, [table(spark, root, t).select(F.lit(i).alias("i"), F.col(c).cast("string").alias("key"))
                                      for i, (t, c) in enumerate(keys)])
    per_key = values.groupBy("i", "key").agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where(F.col("key").isNull() | (F.col("n") > 1)).groupBy("i").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("nulls"), F.count("key").alias("repeated")).collect()
    if bad:
        detail = "; ".join(f"{'.'.join(keys[r.i])}: {r.nulls} null, {r.repeated} repeated" for r in sorted(bad))
        raise SourceKeyError(f"source keys are not usable: {detail}")


SOURCE_KEY_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null_keys, count(DISTINCT {c})::BIGINT AS n_distinct_keys,
  (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))::BIGINT AS n_repeated_keys
FROM {t}""" for t, c in SOURCE_KEYS)
