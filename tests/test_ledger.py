"""Ledger views against their DuckDB SQL on sf0.01 and the odd tables."""

import pytest

from ledgerline.plans import ledger as lg
from tests.compare import assert_same, duck

CASES = [
    (lg.status_text_rows, lg.STATUS_TEXT_SQL),
    (lg.latest_status_per_row, lg.LATEST_STATUS_PER_ROW_SQL),
    (lg.duplicate_deliveries, lg.DUPLICATE_DELIVERIES_SQL),
    (lg.failed_rows_quarantine, lg.FAILED_ROWS_QUARANTINE_SQL),
    (lg.retry_attempts_profile, lg.RETRY_ATTEMPTS_PROFILE_SQL),
    (lg.run_summary, lg.RUN_SUMMARY_SQL),
    (lg.ledger_reconciliation, lg.LEDGER_RECONCILIATION_SQL),
    (lg.pending_rows, lg.PENDING_ROWS_SQL),
    (lg.attach_import_status, lg.ATTACH_IMPORT_STATUS_SQL),
    (lg.write_status_csv, lg.WRITE_STATUS_CSV_SQL),
    (lg.migrated_lead_state, lg.MIGRATED_LEAD_STATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_odd_matches_sql(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


def test_lead_state_merges_in_any_order_and_idempotently(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline.plans.common import table

    leads = table(spark, sf001, "lead_client")
    results = table(spark, sf001, "load_result")
    runs = sorted(r[0] for r in results.where("feed = 'lead_client'").select("run_seq").distinct().collect())
    assert len(runs) >= 2
    all_at_once = lg.merge_lead_state(None, lg.lead_state_updates(leads, results))

    def fold(order):
        state = None
        for run in order:
            state = lg.merge_lead_state(state, lg.lead_state_updates(leads, results.where(F.col("run_seq") == run)))
        return sorted(tuple(r) for r in state.collect())

    want = sorted(tuple(r) for r in all_at_once.collect())
    assert fold(runs) == want
    assert fold(list(reversed(runs)) + runs[:1]) == want


def test_empty_feed_is_reconciled(spark):
    lines = spark.range(3).withColumnRenamed("id", "line_no")
    results = spark.createDataFrame([("full", 0, "created")], "feed string, line_no long, status string")
    rows = lg.reconcile({"full": lines, "empty": lines.where("line_no < 0")}, results).collect()
    assert sorted(map(tuple, rows)) == [("empty", 0, 0, 0, 0, 0), ("full", 3, 1, 1, 2, 0)]
