"""Feed preparation: read as text, clean cells, number rows and cut batches.

Feeds are exports stored cell for cell as text with a ``line_no`` giving each
row's position in its file. Every batching step works on ``row_pos``, the
0-based gap-free rank of ``line_no``, computed without a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import (
    MISSING_TOKENS,
    date_text as date_text_col,
    missing_to_empty,
    null_tokens,
    strip_control_chars as strip_col,
    trim_or_missing as trim_or_missing_col,
    trim_unicode as trim_unicode_col,
)
from ledgerline.operators.batching import batch_by_group as batch_groups
from ledgerline.operators.batching import batch_by_rows as batch_rows
from ledgerline.operators.batching import group_rows, keys_first_seen, pack_batches as pack
from ledgerline.operators.batching import row_range as take_range
from ledgerline.operators.positions import rank_by, with_positions
from ledgerline.plans.common import CTRL_SQL_PATTERN, TOKENS_SQL, table, trim_ws_sql

LINE = "line_no"


def text_columns(df: DataFrame, skip=(LINE,)) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in skip and f.dataType.simpleString() == "string"]


def record_map(df: DataFrame, columns, cell=lambda c: c):
    """A header-keyed record: column name to ``cell(column)``, as a MAP<STRING,STRING>."""
    return F.create_map(*[x for c in columns for x in (F.lit(c), cell(F.col(c)))])


# ---------------------------------------------------------------- reading and cleaning cells


def read_feed_tokens(spark: SparkSession, root: str, tokens=MISSING_TOKENS) -> DataFrame:
    """The lead client feed as a CSV reader sees it: exact missing-value words become null."""
    df = table(spark, root, "lead_client")
    return df.select(LINE, *[null_tokens(c, tokens).alias(c) for c in df.columns if c != LINE])


def _tokens_sql(table_name: str, columns) -> str:
    cols = ", ".join(f"CASE WHEN {c} IN {TOKENS_SQL} THEN NULL ELSE {c} END AS {c}" for c in columns)
    return f"SELECT line_no, {cols} FROM {table_name}"


LEAD_CLIENT_COLUMNS = ("crm_client_id", "salesperson", "salesperson_id", "company_name", "management_company",
                       "management_company_id", "status", "crm_status", "street", "street2", "city", "state", "zip",
                       "country", "phone_number", "phone2", "fax", "email", "website", "number_of_rooms", "brand",
                       "sub_brand", "estimated_opening_date", "crm_property_type", "property_id", "lead_source",
                       "lead_source_id", "lead_generator", "lead_generator_id", "source_notes", "created_date",
                       "call_back_date", "import_status")
PROPOSAL_LINE_COLUMNS = ("crm_proposal_id", "section", "product_code", "product_name", "description", "quantity",
                         "unit_price", "discount", "uom")
SALE_ORDER_COLUMNS = ("crm_proposal_id", "crm_client_id", "order_name", "order_state", "proposal_date", "salesperson",
                      "amount_total", "currency", "payment_terms", "notes")
LEAD_SERVICE_COLUMNS = ("crm_lead_id", "service", "interested", "room_count", "target_date", "notes")
LEAD_NOTE_COLUMNS = ("note_id", "crm_lead_id", "note_date", "note_type", "author", "subject", "body", "import_status")
LEAD_PERSON_COLUMNS = ("crm_lead_id", "crm_person_id", "contact_type", "first_name", "last_name", "email",
                       "job_position", "birthday", "phone", "mobile", "home_phone", "fax", "street1", "street2",
                       "city", "state", "country", "internal_notes", "contact_relationship")

READ_FEED_TOKENS_SQL = _tokens_sql("lead_client", LEAD_CLIENT_COLUMNS)


def read_feed_verbatim(spark: SparkSession, root: str) -> DataFrame:
    """The order-line feed verbatim: every cell as text, a missing cell as '', with row positions."""
    df = table(spark, root, "proposal_line")
    cells = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_columns(df)]
    return rank_by(df.select(LINE, *cells)).select(LINE, "row_pos", *[c for c in text_columns(df)])


READ_FEED_VERBATIM_SQL = ("SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS row_pos, "
                          + ", ".join(f"coalesce({c}, '') AS {c}" for c in PROPOSAL_LINE_COLUMNS)
                          + " FROM proposal_line")


def to_text_cells(spark: SparkSession, root: str, tokens=MISSING_TOKENS) -> DataFrame:
    """The sale order feed as sent: missing cells become '', all others unchanged."""
    df = table(spark, root, "sale_order")
    return df.select(LINE, *[missing_to_empty(c, tokens).alias(c) for c in df.columns if c != LINE])


def _empty_sql(c):
    return f"CASE WHEN {c} IS NULL OR {c} IN {TOKENS_SQL} THEN '' ELSE {c} END"


TO_TEXT_CELLS_SQL = "SELECT line_no, " + ", ".join(f"{_empty_sql(c)} AS {c}" for c in SALE_ORDER_COLUMNS) + " FROM sale_order"


def strip_control_chars(spark: SparkSession, root: str) -> DataFrame:
    """Lead history subject, author and body without the control characters XML rejects."""
    df = table(spark, root, "lead_note")
    return df.select(LINE, *[strip_col(c).alias(c) for c in ("subject", "author", "body")])


def _strip_sql(c):
    return f"regexp_replace({c}, {CTRL_SQL_PATTERN}, '', 'g')"


STRIP_CONTROL_CHARS_SQL = "SELECT line_no, " + ", ".join(f"{_strip_sql(c)} AS {c}" for c in ("subject", "author", "body")) + " FROM lead_note"


def trim_unicode(spark: SparkSession, root: str) -> DataFrame:
    """Order-line cells trimmed of Unicode white space, missing cells as ''."""
    df = table(spark, root, "proposal_line")
    return df.select(LINE, *[trim_unicode_col(c).alias(c) for c in df.columns if c != LINE])


TRIM_UNICODE_SQL = ("SELECT line_no, " + ", ".join(f"{trim_ws_sql(f'coalesce({c}, {chr(39)}{chr(39)})')} AS {c}"
                                                   for c in PROPOSAL_LINE_COLUMNS) + " FROM proposal_line")


def trim_or_missing(spark: SparkSession, root: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Services-interested cells: missing stays null (sent as false), others trimmed."""
    df = table(spark, root, "lead_service")
    return df.select(LINE, *[trim_or_missing_col(c, tokens).alias(c) for c in df.columns if c != LINE])


TRIM_OR_MISSING_SQL = ("SELECT line_no, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN {TOKENS_SQL} THEN NULL ELSE {trim_ws_sql(c)} END AS {c}"
    for c in LEAD_SERVICE_COLUMNS) + " FROM lead_service")


def clean_cell(c, tokens=MISSING_TOKENS):
    """The loaders' default cleaning: missing-value words to '', then control characters removed."""
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit("")).otherwise(strip_col(c))


def clean_feed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every lead history text cell cleaned as the loaders do by default (never null)."""
    df = table(spark, root, "lead_note")
    return df.select(LINE, *[clean_cell(F.col(c)).alias(c) for c in df.columns if c != LINE])


CLEAN_FEED_CELLS_SQL = ("SELECT line_no, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN {TOKENS_SQL} THEN '' ELSE {_strip_sql(c)} END AS {c}"
    for c in LEAD_NOTE_COLUMNS) + " FROM lead_note")


def feed_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Each lead person row as the header-keyed record the loader sends."""
    df = table(spark, root, "lead_person")
    cols = [c for c in df.columns if c != LINE]
    return df.select(LINE, record_map(df, cols, lambda c: missing_to_empty(c)).alias("record"))


FEED_RECORDS_JSON_SQL = ("SELECT line_no, MAP {" + ", ".join(f"'{c}': {_empty_sql(c)}" for c in LEAD_PERSON_COLUMNS)
                         + "} AS record FROM lead_person")


def date_text(spark: SparkSession, root: str) -> DataFrame:
    """Client audit timestamps as yyyy-MM-dd text; null gives ''."""
    df = table(spark, root, "crm_client").select("client_id", "created_date", "last_updated_date")
    return df.select("client_id", date_text_col("created_date").alias("created_text"),
                     date_text_col("last_updated_date").alias("updated_text"))


DATE_TEXT_SQL = """SELECT client_id, coalesce(strftime(created_date, '%Y-%m-%d'), '') AS created_text,
  coalesce(strftime(last_updated_date, '%Y-%m-%d'), '') AS updated_text FROM crm_client"""

# ---------------------------------------------------------------- positions and batches


def feed_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Lead history rows numbered from 0 in file order, gap-free."""
    return rank_by(table(spark, root, "lead_note").select(LINE))


ROW_POS_SQL = "(row_number() OVER (ORDER BY line_no) - 1)::BIGINT"
FEED_ROW_IDS_SQL = f"SELECT line_no, {ROW_POS_SQL} AS row_pos FROM lead_note"


def batch_by_rows(spark: SparkSession, root: str, size: int = 100, start: int = 10900) -> DataFrame:
    """Lead history rows in consecutive batches of ``size`` from row ``start`` (the history loader's restart row)."""
    rows = rank_by(table(spark, root, "lead_note").select(LINE))
    return batch_rows(rows, size, start).select(LINE, "row_pos", "batch_id")


BATCH_BY_ROWS_SQL = f"""SELECT line_no, row_pos, ((row_pos - 10900) // 100)::BIGINT AS batch_id
FROM (SELECT line_no, {ROW_POS_SQL} AS row_pos FROM lead_note) WHERE row_pos >= 10900"""


def row_range(spark: SparkSession, root: str, start: int = 10, stop: int | None = None) -> DataFrame:
    """Lead client rows with ``start <= row_pos < stop`` (the lead-client loader starts at row 10)."""
    rows = rank_by(table(spark, root, "lead_client").select(LINE, "crm_client_id"))
    return take_range(rows, start, stop).select(LINE, "row_pos", "crm_client_id")


ROW_RANGE_SQL = f"""SELECT line_no, row_pos, crm_client_id FROM
(SELECT line_no, crm_client_id, {ROW_POS_SQL} AS row_pos FROM lead_client) WHERE row_pos >= 10"""


def send_order(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Lead persons in send order: relationship ascending by code point, missing last, ties by line_no."""
    rel = df.withColumn("relationship", null_tokens("contact_relationship", tokens))
    ordered = with_positions(rel, [F.col("relationship").asc_nulls_last(), F.col(LINE).asc()], "send_pos")
    return ordered.withColumn("batch_id", F.floor(F.col("send_pos") / 100).cast("long"))


def lead_person_send_order(spark: SparkSession, root: str) -> DataFrame:
    """Lead persons ordered for sending by contact relationship, then batched by 100."""
    df = table(spark, root, "lead_person").select(LINE, "contact_relationship")
    return send_order(df).select("send_pos", LINE, "relationship", "batch_id")


SEND_ORDER_SQL = f"""SELECT (row_number() OVER (ORDER BY relationship ASC NULLS LAST, line_no) - 1)::BIGINT AS send_pos,
  line_no, relationship FROM (SELECT line_no, CASE WHEN contact_relationship IN {TOKENS_SQL} THEN NULL
  ELSE contact_relationship END AS relationship FROM lead_person)"""
LEAD_PERSON_SEND_ORDER_SQL = f"SELECT send_pos, line_no, relationship, (send_pos // 100)::BIGINT AS batch_id FROM ({SEND_ORDER_SQL})"


def proposal_key(c="crm_proposal_id"):
    """Group key of an order line: the proposal id trimmed of Unicode white space, null as ''."""
    return trim_unicode_col(c)


PROPOSAL_KEY_SQL = trim_ws_sql("coalesce(crm_proposal_id, '')")


def proposal_rows(spark: SparkSession, root: str) -> DataFrame:
    df = table(spark, root, "proposal_line").select(LINE, proposal_key().alias("proposal_key"))
    return rank_by(df)


def proposal_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Distinct proposal keys in order of first appearance, with first position and line count."""
    groups = keys_first_seen(proposal_rows(spark, root), "proposal_key")
    return groups.select("proposal_key", "group_seq", "first_row_pos", "n_lines")


GROUPS_SQL = f"""WITH r AS (SELECT line_no, {PROPOSAL_KEY_SQL} AS proposal_key, {ROW_POS_SQL} AS row_pos FROM proposal_line),
g AS (SELECT proposal_key, min(row_pos) AS first_row_pos, count(*)::BIGINT AS n_lines FROM r GROUP BY proposal_key),
gs AS (SELECT proposal_key, (row_number() OVER (ORDER BY first_row_pos) - 1)::BIGINT AS group_seq, first_row_pos, n_lines FROM g)"""
PROPOSAL_FIRST_SEEN_SQL = f"{GROUPS_SQL} SELECT proposal_key, group_seq, first_row_pos, n_lines FROM gs"


def batch_by_group(spark: SparkSession, root: str, groups_per_batch: int = 100) -> DataFrame:
    """Order lines in batches of ``groups_per_batch`` whole proposals, in first-seen order."""
    rows = batch_groups(proposal_rows(spark, root), "proposal_key", groups_per_batch, pos=LINE)
    return rows.select(LINE, "row_pos", "proposal_key", "group_seq", "batch_id")


BATCH_BY_GROUP_SQL = f"""{GROUPS_SQL}
SELECT r.line_no, r.row_pos, r.proposal_key, gs.group_seq, (gs.group_seq // 100)::BIGINT AS batch_id
FROM r JOIN gs USING (proposal_key)"""


def group_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each proposal key with the line numbers of all its order lines, ascending."""
    df = table(spark, root, "proposal_line").select(LINE, proposal_key().alias("proposal_key"))
    return group_rows(df, "proposal_key", LINE, name="line_nos")


GROUP_ORDER_LINES_SQL = f"""SELECT {PROPOSAL_KEY_SQL} AS proposal_key, list_sort(list(line_no)) AS line_nos
FROM proposal_line GROUP BY 1"""


def pack_batches(spark: SparkSession, root: str, groups_per_batch: int = 100) -> DataFrame:
    """Each order-line batch with its group and row counts and line numbers by group, then file order."""
    lines = table(spark, root, "proposal_line").select(LINE, proposal_key().alias("proposal_key"))
    rows = batch_groups(lines, "proposal_key", groups_per_batch, pos=LINE)
    packed = pack(rows, ["group_seq", LINE], LINE, name="line_nos",
                  extra=[(F.max("group_seq") - F.min("group_seq") + 1).cast("long").alias("n_groups")])
    return packed.select("batch_id", "n_groups", "n_rows", "line_nos")


PACK_BATCHES_SQL = f"""WITH b AS ({BATCH_BY_GROUP_SQL})
SELECT batch_id, count(DISTINCT group_seq)::BIGINT AS n_groups, count(*)::BIGINT AS n_rows,
  list(line_no ORDER BY group_seq, line_no) AS line_nos FROM b GROUP BY batch_id"""


def order_line_batch_skew(spark: SparkSession, root: str, groups_per_batch: int = 100) -> DataFrame:
    """How uneven whole-proposal batches are: sizes of the smallest and largest batch and the largest proposal.

    Computed from the per-proposal counts alone (one row per proposal), then
    per batch, then once overall; rows are never joined back. First appearance
    is the smallest line_no, which orders proposals like their first position.
    """
    lines = table(spark, root, "proposal_line").select(LINE, proposal_key().alias("proposal_key"))
    groups = keys_first_seen(lines, "proposal_key", LINE).withColumn(
        "batch_id", F.floor(F.col("group_seq") / groups_per_batch).cast("long"))
    biggest_group = F.struct((-F.col("n_lines")).alias("neg_lines"), F.col("first_row_pos").alias("first"),
                             F.col("proposal_key").alias("key"), F.col("n_lines").alias("lines"))
    batches = groups.groupBy("batch_id").agg(
        F.sum("n_lines").alias("rows"), F.count(F.lit(1)).alias("groups"), F.min(biggest_group).alias("big"))
    overall = batches.agg(
        F.sum("rows").alias("n_rows"), F.sum("groups").alias("n_groups"), F.count(F.lit(1)).alias("n_batches"),
        F.min("rows").alias("min_batch_rows"), F.max("rows").alias("max_batch_rows"),
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("batch_id").alias("id"))).alias("largest_batch"),
        F.min("big").alias("big"))
    return overall.select(
        F.col("n_rows").cast("long"), F.col("n_groups").cast("long"), F.col("n_batches").cast("long"),
        F.col("min_batch_rows").cast("long"), F.col("max_batch_rows").cast("long"),
        F.col("largest_batch.id").alias("largest_batch_id"), F.col("big.key").alias("largest_group_key"),
        F.col("big.lines").cast("long").alias("largest_group_rows"))


ORDER_LINE_BATCH_SKEW_SQL = f"""{GROUPS_SQL},
b AS (SELECT group_seq // 100 AS batch_id, sum(n_lines) AS rows FROM gs GROUP BY 1)
SELECT (SELECT sum(n_lines) FROM gs)::BIGINT AS n_rows, (SELECT count(*) FROM gs)::BIGINT AS n_groups,
  (SELECT count(*) FROM b)::BIGINT AS n_batches, (SELECT min(rows) FROM b)::BIGINT AS min_batch_rows,
  (SELECT max(rows) FROM b)::BIGINT AS max_batch_rows,
  (SELECT batch_id FROM b ORDER BY rows DESC, batch_id LIMIT 1)::BIGINT AS largest_batch_id,
  (SELECT proposal_key FROM gs ORDER BY n_lines DESC, first_row_pos LIMIT 1) AS largest_group_key,
  (SELECT max(n_lines) FROM gs)::BIGINT AS largest_group_rows"""
