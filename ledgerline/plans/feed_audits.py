"""Audits of the feed exports before loading: dirty cells, repeats, orphans, hot keys and date quality.

Every audit pre-aggregates before it shuffles: per-value or per-key counts are
combined map-side, so a hot key (one lead or one catalog proposal holding a
large share of rows) costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import (
    MISSING_TOKENS,
    count_control_chars,
    has_control_chars,
    id_key,
    is_blank_ws,
    parse_mixed_date,
    trim_ws,
)
from ledgerline.operators.prefix import max_before
from ledgerline.plans.common import CTRL_SQL_PATTERN, TOKENS_SQL, table, trim_ws_sql
from ledgerline.plans.feeds import (
    LEAD_CLIENT_COLUMNS,
    PROPOSAL_LINE_COLUMNS,
    proposal_key,
    text_columns,
)

FEED_TABLES = ("lead_client", "lead_person", "lead_service", "lead_note", "sale_order", "proposal_line")


def unpivot(df: DataFrame, columns, keep=(), where=None) -> DataFrame:
    """Rows of (kept columns..., column_name, value) for every listed column, or its cells that pass ``where``, in one pass."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    if where is not None:
        cells = F.filter(cells, lambda cell: where(cell["value"]))
    return df.select(*keep, F.explode(cells).alias("__cell")).select(*keep, "__cell.column_name", "__cell.value")


def feed_token_profile(spark: SparkSession, root: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Per lead client column: nulls, missing-value words, white-space-only cells, padded cells, distinct values."""
    df = table(spark, root, "lead_client")
    cols = [c for c in df.columns if c != "line_no"]
    per_value = unpivot(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    token = v.isin(list(tokens))
    blank = is_blank_ws(v)
    padded = v.isNotNull() & ~token & ~blank & (trim_ws(v) != v)
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_null"),
        F.sum(F.when(token, F.col("n")).otherwise(0)).cast("long").alias("n_token"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).cast("long").alias("n_blank"),
        F.sum(F.when(padded, F.col("n")).otherwise(0)).cast("long").alias("n_padded"),
        F.count(v).cast("long").alias("n_distinct"),
    )


FEED_TOKEN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
  count(*) FILTER (WHERE {c} IN {TOKENS_SQL})::BIGINT AS n_token,
  count(*) FILTER (WHERE length({c}) > 0 AND {trim_ws_sql(c)} = '')::BIGINT AS n_blank,
  count(*) FILTER (WHERE {c} NOT IN {TOKENS_SQL} AND NOT (length({c}) > 0 AND {trim_ws_sql(c)} = '')
                   AND {trim_ws_sql(c)} <> {c})::BIGINT AS n_padded,
  count(DISTINCT {c})::BIGINT AS n_distinct FROM lead_client""" for c in LEAD_CLIENT_COLUMNS)


def control_char_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding control characters the transport rejects, per feed and column, across all text feeds."""
    parts = []
    for name in FEED_TABLES:
        df = table(spark, root, name)
        cells = unpivot(df, text_columns(df), keep=["line_no"], where=has_control_chars)
        parts.append(cells.select(F.lit(name).alias("feed"), "column_name", "line_no",
                                  count_control_chars("value").alias("n")))
    cells = reduce(DataFrame.unionByName, parts)
    return cells.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").cast("long").alias("n_chars"),
        F.min("line_no").alias("first_line_no"))


def _control_char_sql(tables_columns) -> str:
    parts = []
    for t, cols in tables_columns:
        for c in cols:
            stripped = f"regexp_replace({c}, {CTRL_SQL_PATTERN}, '', 'g')"
            parts.append(f"""SELECT '{t}' AS feed, '{c}' AS column_name, count(*)::BIGINT AS n_cells,
  sum(length({c}) - length({stripped}))::BIGINT AS n_chars, min(line_no)::BIGINT AS first_line_no
FROM {t} WHERE regexp_matches({c}, {CTRL_SQL_PATTERN}) HAVING count(*) > 0""")
    return "\nUNION ALL\n".join(parts)


def feed_profile_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values (HyperLogLog, ``rsd`` relative error) and exact nulls per order-line column.

    Cells are unpivoted to (column, text) so one sketch per column is kept in
    a grouped aggregate, combined map-side; values compare as their text.
    """
    df = table(spark, root, "proposal_line")
    cells = unpivot(df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]), df.columns)
    return cells.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"))


FEED_PROFILE_APPROX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::DOUBLE AS approx_distinct, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null FROM proposal_line"
    for c in ("line_no",) + PROPOSAL_LINE_COLUMNS)


def proposal_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    df = table(spark, root, "proposal_line").select(proposal_key().alias("proposal_key"))
    return df.groupBy("proposal_key").agg(F.count(F.lit(1)).alias("lines"))


QUANTILES = (0.5, 0.9, 0.99)


def group_size_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of lines per proposal (exact maximum), to choose groups per batch."""
    sizes = proposal_group_sizes(spark, root)
    one = sizes.agg(F.percentile_approx("lines", list(QUANTILES), accuracy).alias("qs"), F.max("lines").alias("mx"))
    rows = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.col("qs")[i].cast("long").alias("lines"))
                               for i, q in enumerate(QUANTILES)],
                             F.struct(F.lit(1.0).alias("q"), F.col("mx").cast("long").alias("lines"))))
    return one.select(rows.alias("r")).select("r.*")


def heavy_proposal_keys(spark: SparkSession, root: str, share: float = 0.0075) -> DataFrame:
    """Proposals holding at least ``share`` of all order lines, with their line counts.

    Counts are exact (per-key counts are combined map-side); the default share
    sits between the 0.5% that must be left out and the 1% that must be kept.
    """
    sizes = proposal_group_sizes(spark, root)
    total = table(spark, root, "proposal_line").count()
    return sizes.where(F.col("lines") >= F.lit(share * total)).select(
        "proposal_key", F.col("lines").cast("double").alias("approx_lines"))


def lead_client_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Leads exported more than once, their line numbers, and whether all copies agree cell for cell."""
    df = table(spark, root, "lead_client")
    body = F.struct(*[F.col(c) for c in df.columns if c != "line_no"])
    # Only the few repeated leads are read in full width.
    repeated = df.groupBy(F.col("crm_client_id").alias("__id")).count().where("count > 1")
    return df.join(repeated, F.col("crm_client_id").eqNullSafe(F.col("__id")), "left_semi").groupBy("crm_client_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("line_no")).alias("line_nos"),
        F.min(body).alias("__lo"), F.max(body).alias("__hi"),
    ).select(
        "crm_client_id", "n_rows", "line_nos", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"))


LEAD_CLIENT_REPEATS_SQL = f"""SELECT crm_client_id, count(*)::BIGINT AS n_rows, list_sort(list(line_no)) AS line_nos,
  count(DISTINCT ({", ".join(c for c in LEAD_CLIENT_COLUMNS if c != 'crm_client_id')})) = 1 AS identical
FROM lead_client GROUP BY crm_client_id HAVING count(*) >= 2"""


def lead_person_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Lead persons whose lead is not in the lead client feed (blank lead ids never match)."""
    persons = table(spark, root, "lead_person").select("line_no", "crm_lead_id").withColumn("__k", id_key("crm_lead_id"))
    leads = table(spark, root, "lead_client").select(id_key("crm_client_id").alias("__k")).where(F.col("__k") != "").distinct()
    return persons.join(leads, "__k", "left_anti").select("line_no", "crm_lead_id")


def id_key_sql(c: str) -> str:
    return f"upper({trim_ws_sql(c)})"


LEAD_PERSON_ORPHANS_SQL = f"""SELECT line_no, crm_lead_id FROM lead_person p WHERE NOT EXISTS (
  SELECT 1 FROM lead_client l WHERE {id_key_sql('l.crm_client_id')} = {id_key_sql('p.crm_lead_id')}
  AND {id_key_sql('l.crm_client_id')} <> '')"""


def proposal_lines_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Proposal keys of the order-line feed with no quote or sales order, with their line counts."""
    lines = table(spark, root, "proposal_line").select(F.coalesce(id_key("crm_proposal_id"), F.lit("")).alias("proposal_key"))
    counts = lines.groupBy("proposal_key").agg(F.count(F.lit(1)).alias("n_lines"))
    orders = table(spark, root, "sale_order").select(id_key("crm_proposal_id").alias("proposal_key")).distinct()
    return counts.join(orders, "proposal_key", "left_anti")


PROPOSAL_LINES_WITHOUT_ORDER_SQL = f"""SELECT coalesce({id_key_sql('crm_proposal_id')}, '') AS proposal_key, count(*)::BIGINT AS n_lines
FROM proposal_line GROUP BY 1 HAVING proposal_key NOT IN (SELECT {id_key_sql('crm_proposal_id')} FROM sale_order
  WHERE crm_proposal_id IS NOT NULL)"""

# Answers that count as "interested" in the services feed, compared trimmed and ignoring case.
INTERESTED_ANSWERS = ("1", "true", "yes")


def lead_contact_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Each lead with its export rows, contact persons, services (and how many interested) and history notes."""
    leads = (table(spark, root, "lead_client").select(id_key("crm_client_id").alias("crm_client_id"))
             .where(F.col("crm_client_id") != "").groupBy("crm_client_id").agg(F.count(F.lit(1)).alias("n_rows")))

    def per_lead(name, *aggs):
        df = table(spark, root, name)
        return df.groupBy(id_key("crm_lead_id").alias("crm_client_id")).agg(*aggs)

    persons = per_lead("lead_person", F.count(F.lit(1)).alias("n_persons"))
    services = per_lead("lead_service", F.count(F.lit(1)).alias("n_services"),
                        F.count(F.when(F.lower(trim_ws("interested")).isin(list(INTERESTED_ANSWERS)), 1)).alias("n_interested"))
    notes = per_lead("lead_note", F.count(F.lit(1)).alias("n_notes"))
    out = leads.join(persons, "crm_client_id", "left").join(services, "crm_client_id", "left").join(notes, "crm_client_id", "left")
    return out.select("crm_client_id", "n_rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                   for c in ("n_persons", "n_services", "n_notes", "n_interested")])


LEAD_CONTACT_ROLLUP_SQL = f"""WITH l AS (SELECT {id_key_sql('crm_client_id')} AS k, count(*) AS n FROM lead_client GROUP BY 1 HAVING k <> ''),
p AS (SELECT {id_key_sql('crm_lead_id')} AS k, count(*) AS n FROM lead_person GROUP BY 1),
s AS (SELECT {id_key_sql('crm_lead_id')} AS k, count(*) AS n,
      count(*) FILTER (WHERE lower({trim_ws_sql('interested')}) IN ('1', 'true', 'yes')) AS i FROM lead_service GROUP BY 1),
n AS (SELECT {id_key_sql('crm_lead_id')} AS k, count(*) AS n FROM lead_note GROUP BY 1)
SELECT l.k AS crm_client_id, l.n::BIGINT AS n_rows, coalesce(p.n, 0)::BIGINT AS n_persons, coalesce(s.n, 0)::BIGINT AS n_services,
  coalesce(n.n, 0)::BIGINT AS n_notes, coalesce(s.i, 0)::BIGINT AS n_interested
FROM l LEFT JOIN p ON l.k = p.k LEFT JOIN s ON l.k = s.k LEFT JOIN n ON l.k = n.k"""


def lead_note_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per lead: notes, undated notes, first and last date, and notes dated earlier than an earlier-filed note.

    The "earlier-filed" maximum is a prefix maximum that splits a hot lead
    across tasks (see ``max_before``) instead of a window over each lead.
    """
    df = table(spark, root, "lead_note").select(
        "line_no", id_key("crm_lead_id").alias("crm_lead_id"), parse_mixed_date("note_date").alias("note_day"))
    marked = max_before(df, "crm_lead_id", "line_no", "note_day", "__prev_max").withColumn(
        "__late", F.coalesce(F.col("note_day") < F.col("__prev_max"), F.lit(False)))
    return marked.groupBy("crm_lead_id").agg(
        F.count(F.lit(1)).alias("n_notes"), F.count(F.when(F.col("note_day").isNull(), 1)).alias("n_undated"),
        F.min("note_day").alias("first_day"), F.max("note_day").alias("last_day"),
        F.count(F.when(F.col("__late"), 1)).alias("n_late"))


def _feed_text_columns():
    from ledgerline.plans.feeds import (
        LEAD_NOTE_COLUMNS,
        LEAD_PERSON_COLUMNS,
        LEAD_SERVICE_COLUMNS,
        SALE_ORDER_COLUMNS,
    )
    return [("lead_client", LEAD_CLIENT_COLUMNS), ("lead_person", LEAD_PERSON_COLUMNS),
            ("lead_service", LEAD_SERVICE_COLUMNS), ("lead_note", LEAD_NOTE_COLUMNS),
            ("sale_order", SALE_ORDER_COLUMNS), ("proposal_line", PROPOSAL_LINE_COLUMNS)]


CONTROL_CHAR_AUDIT_SQL = _control_char_sql(_feed_text_columns())


def _note_day_sql(c: str) -> str:
    t = trim_ws_sql(c)
    return f"""CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE
  WHEN regexp_full_match({t}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN try_strptime({t}, '%m-%d-%Y')::DATE
  WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE
  WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')::DATE
  END"""


LEAD_NOTE_TIMELINE_SQL = f"""WITH d AS (SELECT line_no, {id_key_sql('crm_lead_id')} AS k, {_note_day_sql('note_date')} AS note_day FROM lead_note),
m AS (SELECT *, max(note_day) OVER (PARTITION BY k ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d)
SELECT k AS crm_lead_id, count(*)::BIGINT AS n_notes, count(*) FILTER (WHERE note_day IS NULL)::BIGINT AS n_undated,
  min(note_day) AS first_day, max(note_day) AS last_day,
  count(*) FILTER (WHERE note_day < prev_max)::BIGINT AS n_late FROM m GROUP BY k"""
