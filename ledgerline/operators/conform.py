"""Conforming source rows: lookup labels, the export's filters and the client classification."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import (
    COMPANY_TYPES,
    EXCLUDED_CLIENT_IDS,
    INDIVIDUAL_TYPE,
    PROPERTY_OVERRIDE_IDS,
    PROPERTY_TYPES,
    classify,
    in_names,
)
from ledgerline.functions.text import match_key

# Client code columns, the lookup each one points into, and the label column it resolves to.
CLIENT_LOOKUPS: tuple[tuple[str, str, str], ...] = (
    ("type_property_id", "property", "type_property_name"),
    ("type_hotel_brand_id", "hotel_brand", "type_hotel_brand_name"),
    ("type_hotel_sub_brand_id", "hotel_sub_brand", "type_hotel_sub_brand_name"),
    ("client_status_id", "client_status", "client_status_name"),
    ("type_remote_id", "remote", "type_remote_name"),
    ("type_btv_stb_model_id", "btv_stb_model", "type_btv_stb_model_name"),
    ("btv_type_id", "btv_service", "btv_type_name"),
    ("type_btv_pms_id", "btv_pms", "type_btv_pms_name"),
    ("type_btv_hibox_server_id", "btv_hibox_server", "type_btv_hibox_server_name"),
    ("tent_type_id", "tent_card", "tent_type_name"),
    ("type_wifi_system_id", "wifi_system", "type_wifi_system_name"),
)

# The legacy lead-source code matches type_code.old_type_id of this lookup.
LEAD_SOURCE = ("lead_source_id", "lead_source")


def lookup_table(type_code: DataFrame, lookup: str, code: str = "type_id") -> DataFrame:
    """One row per code of one lookup: (code, label). A repeated code keeps its smallest label."""
    return (type_code.where(F.col("lookup") == lookup).where(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("__code")).agg(F.min("type_name").alias("__label")))


def lookup_labels(df: DataFrame, type_code: DataFrame,
                  lookups: Sequence[tuple[str, str, str]] = CLIENT_LOOKUPS) -> DataFrame:
    """Resolve code columns to labels; null or unmatched codes give null.

    Each lookup is a left join without a hint, so Spark picks the join from measured
    sizes. A column of ``df`` with a label's name is replaced.
    """
    out = df.drop(*[label for _, _, label in lookups])
    for i, (code_col, lookup, label_col) in enumerate(lookups):
        dim = lookup_table(type_code, lookup).select(F.col("__code").alias(f"__code{i}"), F.col("__label").alias(label_col))
        out = out.join(dim, out[code_col] == dim[f"__code{i}"], "left")
    return out.drop(*[f"__code{i}" for i in range(len(lookups))])


def enrich(df: DataFrame, other: DataFrame, left_on: str, right_on: str, cols: Sequence[tuple[str, str]]) -> DataFrame:
    """Left-join ``other`` and add its ``cols`` as (source, output) pairs; unmatched rows get nulls.

    Adaptive execution chooses broadcast or sort-merge from the measured size of ``other``.
    """
    right = other.select(F.col(right_on).alias("__rkey"), *[F.col(s).alias(f"__r_{o}") for s, o in cols])
    joined = df.join(right, df[left_on] == right["__rkey"], "left")
    added = {o for _, o in cols}
    return joined.select(*[F.col(f"`{c}`") for c in df.columns if c not in added],
                         *[F.col(f"__r_{o}").alias(o) for _, o in cols])


def where_flags_unset(df: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Keep rows whose flags are 0 or null."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & ((F.col(f) == 0) | F.col(f).isNull())
    return df.where(cond)


def where_not_value(df: DataFrame, col: str | Column, value) -> DataFrame:
    """Drop rows equal to ``value`` but keep nulls."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(~c.eqNullSafe(F.lit(value)))


def exclude_keys(df: DataFrame, col: str, keys: Iterable[str] | DataFrame, key_col: str | None = None) -> DataFrame:
    """Drop rows whose ``col`` is one of ``keys`` (a null key is dropped too, as with NOT IN).

    ``keys`` is a list, or a DataFrame of keys (column ``key_col``, default
    ``col``) for lists too long for the plan; that form is an anti join.
    """
    if isinstance(keys, DataFrame):
        listed = keys.select(F.col(key_col or col).alias("__key")).where(F.col("__key").isNotNull()).distinct()
        return df.where(F.col(col).isNotNull()).join(listed, df[col] == listed["__key"], "left_anti")
    keys = list(keys)
    if not keys:
        return df
    return df.where(~F.col(col).isin(keys))


def mark_keys(df: DataFrame, col: str, keys: Iterable[str] | DataFrame, name: str, key_col: str | None = None) -> DataFrame:
    """Add boolean ``name``: whether ``col`` is one of ``keys`` (a list, or a DataFrame of keys joined once)."""
    if isinstance(keys, DataFrame):
        listed = (keys.select(F.col(key_col or col).alias("__key")).where(F.col("__key").isNotNull()).distinct()
                  .withColumn("__hit", F.lit(True)))
        joined = df.join(listed, df[col] == listed["__key"], "left")
        return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce("__hit", F.lit(False)).alias(name))
    return df.withColumn(name, F.coalesce(F.col(col).isin(list(keys)), F.lit(False)))


def join_derived(df: DataFrame, derived: DataFrame, key: str, keep: Column | None = None) -> DataFrame:
    """Attach a separately computed table (such as a class per client) by key, keeping only rows it passes."""
    side = derived if keep is None else derived.where(keep)
    return df.join(side, key, "inner")


def project_as(df: DataFrame, columns: Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Project expressions under display labels in one select; a repeated label becomes 'label.1', 'label.2'."""
    from ledgerline.sources.feeds import unique_headers

    names = unique_headers([label for label, _ in columns])
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(n) for (_, e), n in zip(columns, names)])


def recode_from(df: DataFrame, col: str, mapping: DataFrame, name: str | None = None) -> DataFrame:
    """Recode ``col`` by a mapping table, for mappings too large for a list of branches; the result goes to ``name``, by default ``col``.

    ``mapping`` has ``branch``, ``value`` and ``target``. Values compare on ``match_key``, the branch with the least number wins, and values
    without a branch stay as they are, as with ``recode``. Rows are neither added nor dropped.
    """
    first = mapping.where(F.col("value").isNotNull()).groupBy(match_key("value").alias("__key")).agg(
        F.min_by("target", "branch").alias("__target"), F.lit(True).alias("__mapped"))
    joined = df.withColumn("__value", match_key(F.col(f"`{col}`"))).join(first, F.col("__value") == F.col("__key"), "left")
    value = F.when(F.col("__mapped"), F.col("__target")).otherwise(F.col(f"`{col}`"))
    return joined.withColumn(name or col, value).drop("__value", "__key", "__target", "__mapped")


def where_value(df: DataFrame, col: str | Column, value) -> DataFrame:
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c == value)


def not_individual(type_name: Column, individual: str = INDIVIDUAL_TYPE) -> Column:
    """True unless the type name is the individual type; a null or unmatched type passes."""
    return F.coalesce(match_key(type_name) != match_key(F.lit(individual)), F.lit(True))


def is_individual(type_name: Column, individual: str = INDIVIDUAL_TYPE) -> Column:
    return F.coalesce(match_key(type_name) == match_key(F.lit(individual)), F.lit(False))


def live_client_condition(client_id: Column, type_name: Column, excluded: Iterable[str] = EXCLUDED_CLIENT_IDS) -> Column:
    """The export's filters: not deleted, not a prospect, not an individual, not an admin company, not excluded."""
    excluded = list(excluded)
    cond = (
        ((F.col("is_deleted") == 0) | F.col("is_deleted").isNull())
        & ((F.col("is_prospect") == 0) | F.col("is_prospect").isNull())
        & not_individual(type_name)
        & ((F.col("is_admin_company") != 1) | F.col("is_admin_company").isNull())
    )
    if excluded:
        cond = cond & ~client_id.isin(excluded)
    return cond


def client_class(client_id: Column, rooms: Column, type_name: Column, parent_flag: Column,
                 overrides: Iterable[str] = PROPERTY_OVERRIDE_IDS, company_types: Iterable[str] = COMPANY_TYPES,
                 property_types: Iterable[str] = PROPERTY_TYPES) -> Column:
    """First true rule: rooms > 1, override id, company type, property type, parent flag, else Unknown.

    Classification uses the raw type name, before any recode. Individuals
    (class Contact) are filtered out before this runs.
    """
    overrides = list(overrides)
    rules = [
        (rooms > 1, "Property"),
        (client_id.isin(overrides) if overrides else F.lit(False), "Property"),
        (in_names(type_name, company_types), "Company"),
        (in_names(type_name, property_types), "Property"),
        (parent_flag == 1, "Company"),
        (is_individual(type_name), "Contact"),
    ]
    return classify(rules, "Unknown")
