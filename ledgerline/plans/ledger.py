"""Views of the delivery ledger: status text, current state, repeats, failures, runs and reconciliation.

The ledger (``load_result``) holds one row per delivery result: feed, run,
line number, batch, attempts, status, error and when it was recorded. A row
may have several results (reruns, redelivered batches), so every view first
reduces results per (feed, line_no) with map-side combinable aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.status import is_failed, is_ok, latest_result_key, micros_since_epoch, status_text
from ledgerline.functions.text import id_key
from ledgerline.operators.positions import rank_by
from ledgerline.operators.state_table import merge_into, read_state
from ledgerline.plans.common import failed_sql, ok_sql, status_text_sql, table
from ledgerline.plans.feed_audits import FEED_TABLES, id_key_sql
from ledgerline.sources.feeds import read_written_feed, write_feed
from ledgerline.session import new_output_path

LEDGER_COLUMNS = ("feed", "run_seq", "line_no", "batch_no", "attempts", "status", "error", "logged_at")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "load_result")


def status_text_view(results: DataFrame) -> DataFrame:
    return results.select("feed", "run_seq", "line_no", "batch_no",
                          status_text("status", "error").alias("import_status"))


def status_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row with the status text written beside its input row."""
    return status_text_view(ledger(spark, root))


STATUS_TEXT_SQL = f"SELECT feed, run_seq, line_no, batch_no, {status_text_sql()} AS import_status FROM load_result"


def latest_per_row(results: DataFrame) -> DataFrame:
    """Current state of each (feed, line_no): latest run, status text of the current result, ever ok, result count."""
    return results.groupBy("feed", "line_no").agg(
        F.max("run_seq").alias("last_run"),
        F.min(latest_result_key()).alias("__cur"),
        F.max(is_ok("status")).alias("ever_ok"),
        F.count(F.lit(1)).alias("n_results"),
    ).select("feed", "line_no", "last_run", status_text("__cur.status", "__cur.error").alias("import_status"),
             "ever_ok", "n_results")


def latest_status_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered feed row's current state."""
    return latest_per_row(ledger(spark, root))


CURRENT_ORDER_SQL = ("run_seq DESC NULLS LAST, logged_at DESC NULLS LAST, "
                     "CASE WHEN status IS NOT NULL AND status <> '' THEN 0 ELSE 1 END, status ASC NULLS LAST, error ASC NULLS LAST")

LATEST_STATUS_PER_ROW_SQL = f"""WITH r AS (SELECT *, row_number() OVER (PARTITION BY feed, line_no ORDER BY {CURRENT_ORDER_SQL}) AS rn FROM load_result)
SELECT feed, line_no, max(run_seq) AS last_run, max(CASE WHEN rn = 1 THEN {status_text_sql()} END) AS import_status,
  bool_or({ok_sql()}) AS ever_ok, count(*)::BIGINT AS n_results FROM r GROUP BY feed, line_no"""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with two or more successful results, the runs they came from, and exact repeats."""
    results = ledger(spark, root)
    whole = results.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    ok = is_ok("status")
    per_row = whole.groupBy("feed", "line_no").agg(
        F.sum(F.when(ok, F.col("__c")).otherwise(0)).cast("long").alias("n_ok"),
        F.array_sort(F.collect_set(F.when(ok, F.col("run_seq")))).alias("runs"),
        (F.sum("__c") - F.count(F.lit(1))).cast("long").alias("n_exact_repeats"),
    )
    return per_row.where(F.col("n_ok") >= 2).select("feed", "line_no", "n_ok", "runs", "n_exact_repeats")


DUPLICATE_DELIVERIES_SQL = f"""WITH w AS (SELECT feed, line_no, count(*) AS c FROM load_result GROUP BY ALL),
a AS (SELECT feed, line_no, count(*) FILTER (WHERE {ok_sql()})::BIGINT AS n_ok,
      list_sort(list(DISTINCT run_seq) FILTER (WHERE {ok_sql()})) AS runs, count(*) AS n FROM load_result GROUP BY feed, line_no),
d AS (SELECT feed, line_no, count(*) AS nd FROM (SELECT DISTINCT * FROM load_result) GROUP BY feed, line_no)
SELECT a.feed, a.line_no, a.n_ok, a.runs, (a.n - d.nd)::BIGINT AS n_exact_repeats FROM a JOIN d USING (feed, line_no) WHERE a.n_ok >= 2"""


def current_result(results: DataFrame) -> DataFrame:
    """The current result of each (feed, line_no), a success preferred among equally recent results."""
    key = F.struct(
        (-F.col("run_seq").cast("long")).alias("neg_run"),
        (-micros_since_epoch(F.col("logged_at"))).alias("neg_logged"),
        F.when(is_ok("status"), 0).otherwise(1).alias("ok_rank"),
        F.col("status").isNull().alias("status_null"), F.col("status").alias("status"),
        F.col("error").isNull().alias("error_null"), F.col("error").alias("error"),
        F.col("run_seq").alias("run_seq"), F.col("attempts").alias("attempts"),
    )
    return results.groupBy("feed", "line_no").agg(F.min(key).alias("cur")).select(
        "feed", "line_no", "cur.run_seq", "cur.attempts", "cur.status", "cur.error")


def quarantine(results: DataFrame) -> DataFrame:
    cur = current_result(results)
    return cur.where(~is_ok("status") & is_failed("error")).select(
        "feed", "line_no", F.col("run_seq").alias("last_run"), "attempts", "error")


def failed_rows_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Feed rows whose current result is a failure, written to their own table for review and resend."""
    out = path or new_output_path(spark, "quarantine")
    quarantine(ledger(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


QUARANTINE_ORDER_SQL = (f"run_seq DESC NULLS LAST, logged_at DESC NULLS LAST, CASE WHEN {ok_sql()} THEN 0 ELSE 1 END, "
                        "status ASC NULLS LAST, error ASC NULLS LAST")
FAILED_ROWS_QUARANTINE_SQL = f"""SELECT feed, line_no, run_seq AS last_run, attempts, error FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, line_no ORDER BY {QUARANTINE_ORDER_SQL}) AS rn FROM load_result)
WHERE rn = 1 AND NOT {ok_sql()} AND {failed_sql()}"""


def retry_attempts_profile(spark: SparkSession, root: str) -> DataFrame:
    """Results per feed and number of attempts, with success and failure counts."""
    return ledger(spark, root).groupBy("feed", "attempts").agg(
        F.count(F.lit(1)).alias("n_results"), F.count(F.when(is_ok("status"), 1)).alias("n_ok"),
        F.count(F.when(is_failed("error"), 1)).alias("n_failed"))


RETRY_ATTEMPTS_PROFILE_SQL = f"""SELECT feed, attempts, count(*)::BIGINT AS n_results, count(*) FILTER (WHERE {ok_sql()})::BIGINT AS n_ok,
  count(*) FILTER (WHERE {failed_sql()})::BIGINT AS n_failed FROM load_result GROUP BY feed, attempts"""


def summarize_runs(results: DataFrame) -> DataFrame:
    """Per (feed, run): results, distinct rows and batches, successes, failures, exact repeats, largest batch, most attempts.

    Built from staged aggregates (whole rows, then batches and lines) so that
    no distinct count has to hold a run's values in one place.
    """
    run = ["feed", "run_seq"]
    whole = results.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    totals = whole.groupBy(*run).agg(
        F.sum("__c").cast("long").alias("n_results"), F.count(F.lit(1)).alias("__distinct_rows"),
        F.sum(F.when(is_ok("status"), F.col("__c")).otherwise(0)).cast("long").alias("n_ok"),
        F.sum(F.when(is_failed("error"), F.col("__c")).otherwise(0)).cast("long").alias("n_failed"),
        F.max("attempts").alias("max_attempts"))
    batches = whole.groupBy(*run, "batch_no").agg(F.sum("__c").alias("__rows")).groupBy(*run).agg(
        F.count("batch_no").alias("n_batches"), F.max("__rows").cast("long").alias("max_batch_rows"))
    lines = whole.groupBy(*run, "line_no").agg(F.count(F.lit(1)).alias("__x")).groupBy(*run).agg(
        F.count("line_no").alias("n_rows"))
    out = totals.join(lines, run).join(batches, run)
    return out.select("feed", "run_seq", "n_results", "n_rows", "n_batches", "n_ok", "n_failed",
                      (F.col("n_results") - F.col("__distinct_rows")).cast("long").alias("n_repeated"),
                      "max_batch_rows", "max_attempts")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery run per feed summarised."""
    return summarize_runs(ledger(spark, root))


RUN_SUMMARY_SQL = f"""WITH b AS (SELECT feed, run_seq, batch_no, count(*) AS n FROM load_result GROUP BY ALL),
mb AS (SELECT feed, run_seq, max(n) AS max_batch_rows FROM b GROUP BY ALL),
dr AS (SELECT feed, run_seq, count(*) AS nd FROM (SELECT DISTINCT * FROM load_result) GROUP BY ALL)
SELECT r.feed, r.run_seq, count(*)::BIGINT AS n_results, count(DISTINCT line_no)::BIGINT AS n_rows,
  count(DISTINCT batch_no)::BIGINT AS n_batches, count(*) FILTER (WHERE {ok_sql()})::BIGINT AS n_ok,
  count(*) FILTER (WHERE {failed_sql()})::BIGINT AS n_failed, (count(*) - any_value(dr.nd))::BIGINT AS n_repeated,
  any_value(mb.max_batch_rows)::BIGINT AS max_batch_rows, max(attempts) AS max_attempts
FROM load_result r JOIN mb USING (feed, run_seq) JOIN dr USING (feed, run_seq) GROUP BY r.feed, r.run_seq"""


def reconcile(feeds: dict[str, DataFrame], results: DataFrame) -> DataFrame:
    """Per feed: rows, rows with a result, rows done, rows never sent, and results pointing at no row."""
    lines = reduce(DataFrame.unionByName, [
        df.groupBy("line_no").agg(F.count(F.lit(1)).alias("__rows")).select(F.lit(name).alias("feed"), "line_no", "__rows")
        for name, df in feeds.items()])
    per_line = results.where(F.col("feed").isin(list(feeds))).groupBy("feed", "line_no").agg(
        F.count(F.lit(1)).alias("__results"), F.max(is_ok("status")).alias("__ok"))
    joined = lines.join(per_line, ["feed", "line_no"], "full_outer")
    in_feed = F.col("__rows").isNotNull()
    sent = F.col("__results").isNotNull()
    counts = joined.groupBy("feed").agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("n_feed_rows"),
        F.coalesce(F.sum(F.when(in_feed & sent, F.col("__rows"))), F.lit(0)).cast("long").alias("n_with_result"),
        F.coalesce(F.sum(F.when(in_feed & F.coalesce(F.col("__ok"), F.lit(False)), F.col("__rows"))), F.lit(0)).cast("long").alias("n_done"),
        F.coalesce(F.sum(F.when(in_feed & ~sent, F.col("__rows"))), F.lit(0)).cast("long").alias("n_never_sent"),
        F.coalesce(F.sum(F.when(~in_feed, F.col("__results"))), F.lit(0)).cast("long").alias("n_orphan_results"),
    )
    # An empty feed without results has a row of zeros.
    names = results.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, feeds))).alias("feed"))
    return names.join(counts, "feed", "left").fillna(0)


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each feed table reconciled with the delivery ledger."""
    feeds = {name: table(spark, root, name).select("line_no") for name in FEED_TABLES}
    return reconcile(feeds, ledger(spark, root))


LEDGER_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed, (SELECT count(*) FROM {t})::BIGINT AS n_feed_rows,
  (SELECT count(*) FROM {t} f WHERE EXISTS (SELECT 1 FROM load_result r WHERE r.feed = '{t}' AND r.line_no = f.line_no))::BIGINT AS n_with_result,
  (SELECT count(*) FROM {t} f WHERE EXISTS (SELECT 1 FROM load_result r WHERE r.feed = '{t}' AND r.line_no = f.line_no AND {ok_sql('r.status')}))::BIGINT AS n_done,
  (SELECT count(*) FROM {t} f WHERE NOT EXISTS (SELECT 1 FROM load_result r WHERE r.feed = '{t}' AND r.line_no = f.line_no))::BIGINT AS n_never_sent,
  (SELECT count(*) FROM load_result r WHERE r.feed = '{t}' AND r.line_no NOT IN (SELECT line_no FROM {t} WHERE line_no IS NOT NULL))::BIGINT AS n_orphan_results"""
    for t in FEED_TABLES)


def done_lines(results: DataFrame, feed: str, key: str = "line_no") -> DataFrame:
    """Distinct row keys of ``feed`` with a successful result in any run."""
    return results.where((F.col("feed") == feed) & is_ok("status")).select(key).distinct()


def pending(rows: DataFrame, results: DataFrame, feed: str, key: str = "line_no") -> DataFrame:
    """Feed rows without a successful result in any earlier run.

    ``key`` is the column that identifies a row in both the feed and the ledger:
    ``line_no`` within one export, or a business key that survives re-exports.
    """
    return rows.join(done_lines(results, feed, key), key, "left_anti")


def pending_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lead history rows still to be sent, with their row positions."""
    rows = rank_by(table(spark, root, "lead_note").select("line_no"))
    return pending(rows, ledger(spark, root), "lead_note").select("line_no", "row_pos")


PENDING_ROWS_SQL = f"""SELECT line_no, row_pos FROM (SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS row_pos FROM lead_note) n
WHERE line_no NOT IN (SELECT line_no FROM load_result WHERE feed = 'lead_note' AND {ok_sql()})"""


def attach_status(rows: DataFrame, results: DataFrame, feed: str, keep_previous: bool = True,
                  status_col: str = "import_status", key: str = "line_no") -> DataFrame:
    """Put each row's current result beside it as ``status_col``, matched by ``key`` (never by position).

    Rows without a result keep their stored status (null as '') when
    ``keep_previous``, else get ''. The column is added when absent.
    """
    mine = results.where(F.col("feed") == feed)
    if key != "line_no":
        mine = mine.drop("line_no").withColumnRenamed(key, "line_no")
    cur = latest_per_row(mine).select(F.col("line_no").alias(key), F.col("import_status").alias("__new"))
    joined = rows.join(cur, key, "left")
    previous = F.coalesce(F.col(status_col), F.lit("")) if (keep_previous and status_col in rows.columns) else F.lit("")
    value = F.coalesce(F.col("__new"), previous)
    if status_col in rows.columns:
        return joined.select(*[value.alias(c) if c == status_col else F.col(c) for c in rows.columns])
    return joined.select(*rows.columns, value.alias(status_col))


def attach_import_status(spark: SparkSession, root: str) -> DataFrame:
    """Each lead history row's current delivery result as its import status."""
    rows = table(spark, root, "lead_note").select("line_no", "import_status")
    return attach_status(rows, ledger(spark, root), "lead_note")


ATTACH_IMPORT_STATUS_SQL = f"""WITH cur AS (SELECT line_no, {status_text_sql()} AS s FROM (
  SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY {CURRENT_ORDER_SQL}) AS rn FROM load_result WHERE feed = 'lead_note') WHERE rn = 1)
SELECT n.line_no, coalesce(cur.s, coalesce(n.import_status, '')) AS import_status FROM lead_note n LEFT JOIN cur USING (line_no)"""


def write_status_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the lead history feed with its new import status as a headed CSV in a new folder; read it back."""
    rows = attach_status(table(spark, root, "lead_note"), ledger(spark, root), "lead_note")
    out = path or new_output_path(spark, "lead_note_status_csv")
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    write_feed(text, out)
    return read_written_feed(spark, out, text.columns)


WRITE_STATUS_CSV_SQL = f"""WITH cur AS (SELECT line_no, {status_text_sql()} AS s FROM (
  SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY {CURRENT_ORDER_SQL}) AS rn FROM load_result WHERE feed = 'lead_note') WHERE rn = 1)
SELECT n.line_no::VARCHAR AS line_no, coalesce(note_id, '') AS note_id, coalesce(crm_lead_id, '') AS crm_lead_id,
  coalesce(note_date, '') AS note_date, coalesce(note_type, '') AS note_type, coalesce(author, '') AS author,
  coalesce(subject, '') AS subject, coalesce(body, '') AS body, coalesce(cur.s, coalesce(n.import_status, '')) AS import_status
FROM lead_note n LEFT JOIN cur USING (line_no)"""


def lead_state_updates(leads: DataFrame, results: DataFrame) -> DataFrame:
    """Each run's contribution to the migrated-lead state: one row per (lead id, run_seq).

    Results are matched to leads through the lead client rows' line numbers.
    """
    keyed = leads.select("line_no", id_key("crm_client_id").alias("crm_client_id")).where(F.col("crm_client_id") != "")
    res = results.where(F.col("feed") == "lead_client").select("line_no", "run_seq", is_ok("status").alias("__ok"))
    per_run = res.groupBy("line_no", "run_seq").agg(F.max("__ok").alias("__ok"))
    return keyed.join(per_run, "line_no").groupBy("crm_client_id", "run_seq").agg(
        F.min(F.when(F.col("__ok"), F.col("run_seq"))).alias("first_ok_run"), F.max("run_seq").alias("last_run"),
        F.max("__ok").alias("ok")).drop("run_seq")


def merge_lead_state(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge run contributions into the state keyed by lead id.

    Only min, max and logical or are used, so merging runs in any order, or the
    same run twice, gives the same state.
    """
    cols = ["crm_client_id", "first_ok_run", "last_run", "ok"]
    both = updates.select(*cols) if state is None else state.select(*cols).unionByName(updates.select(*cols))
    return both.groupBy("crm_client_id").agg(
        F.min("first_ok_run").alias("first_ok_run"), F.max("last_run").alias("last_run"),
        F.max("ok").alias("ok"))


LEAD_STATE_SCHEMA = T.StructType([
    T.StructField("crm_client_id", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("first_ok_run", T.IntegerType()), T.StructField("last_run", T.IntegerType()), T.StructField("ok", T.BooleanType()),
])


def _merged_leads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new state of leads in one. The number of rows is the latest known; the rest doesn't depend on the order of merges."""
    pairs = old.alias("old").join(new.alias("new"), "crm_client_id", "full_outer")
    return pairs.select(
        "crm_client_id", F.coalesce("new.n_rows", "old.n_rows").alias("n_rows"), F.least("old.first_ok_run", "new.first_ok_run").alias("first_ok_run"),
        F.greatest("old.last_run", "new.last_run").alias("last_run"), F.coalesce(F.greatest("old.ok", "new.ok"), F.lit(False)).alias("ok"))


def merge_lead_feed(path: str, leads: DataFrame) -> list[int]:
    """Bring the leads of a feed and their numbers of rows into the state table at ``path``."""
    rows = leads.select(id_key("crm_client_id").alias("crm_client_id")).where(F.col("crm_client_id") != "").groupBy(
        "crm_client_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return merge_into(path, rows.selectExpr("*", "cast(null AS int) AS first_ok_run", "cast(null AS int) AS last_run", "false AS ok"),
                      ["crm_client_id"], _merged_leads, LEAD_STATE_SCHEMA)


def merge_lead_run(path: str, leads: DataFrame, results: DataFrame) -> list[int]:
    """Merge the results of one delivery run, or of several, into the state table at ``path``; only the parts with their leads are written."""
    changes = merge_lead_state(None, lead_state_updates(leads, results)).withColumn("n_rows", F.lit(None).cast("long"))
    return merge_into(path, changes, ["crm_client_id"], _merged_leads, LEAD_STATE_SCHEMA)


def migrated_lead_state(spark: SparkSession, root: str, path: str | None = None, runs: Sequence[int] | None = None) -> DataFrame:
    """The state table of migrated leads, keyed by lead id, with the runs of the lead client feed merged one by one.

    The table at ``path`` is kept from call to call: pass the new ``runs`` to merge only those. Merging a run again changes nothing.
    """
    leads, results = table(spark, root, "lead_client"), ledger(spark, root).where(F.col("feed") == "lead_client")
    target = path or new_output_path(spark, "migrated_lead_state")
    merge_lead_feed(target, leads)
    if runs is None:
        runs = [r[0] for r in results.select("run_seq").distinct().orderBy("run_seq").collect()]
    for run in runs:
        merge_lead_run(target, leads, results.where(F.col("run_seq") == run))
    return read_state(spark, target, LEAD_STATE_SCHEMA)


MIGRATED_LEAD_STATE_SQL = f"""WITH l AS (SELECT line_no, {id_key_sql('crm_client_id')} AS k FROM lead_client),
r AS (SELECT line_no, run_seq, {ok_sql()} AS ok FROM load_result WHERE feed = 'lead_client')
SELECT l.k AS crm_client_id, count(DISTINCT l.line_no)::BIGINT AS n_rows, min(CASE WHEN r.ok THEN r.run_seq END) AS first_ok_run,
  max(r.run_seq) AS last_run, coalesce(bool_or(r.ok), false) AS ok
FROM l LEFT JOIN r USING (line_no) WHERE l.k <> '' GROUP BY l.k"""
