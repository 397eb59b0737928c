"""Feed cleaning, positions and batching jobs against their DuckDB SQL."""

import pytest

from ledgerline.plans import feeds as fd
from tests.compare import assert_same, duck

CASES = [
    (fd.read_feed_tokens, fd.READ_FEED_TOKENS_SQL),
    (fd.read_feed_verbatim, fd.READ_FEED_VERBATIM_SQL),
    (fd.to_text_cells, fd.TO_TEXT_CELLS_SQL),
    (fd.strip_control_chars, fd.STRIP_CONTROL_CHARS_SQL),
    (fd.trim_unicode, fd.TRIM_UNICODE_SQL),
    (fd.trim_or_missing, fd.TRIM_OR_MISSING_SQL),
    (fd.clean_feed_cells, fd.CLEAN_FEED_CELLS_SQL),
    (fd.feed_records_json, fd.FEED_RECORDS_JSON_SQL),
    (fd.date_text, fd.DATE_TEXT_SQL),
    (fd.feed_row_ids, fd.FEED_ROW_IDS_SQL),
    (fd.batch_by_rows, fd.BATCH_BY_ROWS_SQL),
    (fd.row_range, fd.ROW_RANGE_SQL),
    (fd.lead_person_send_order, fd.LEAD_PERSON_SEND_ORDER_SQL),
    (fd.proposal_first_seen, fd.PROPOSAL_FIRST_SEEN_SQL),
    (fd.batch_by_group, fd.BATCH_BY_GROUP_SQL),
    (fd.group_order_lines, fd.GROUP_ORDER_LINES_SQL),
    (fd.pack_batches, fd.PACK_BATCHES_SQL),
    (fd.order_line_batch_skew, fd.ORDER_LINE_BATCH_SKEW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


def test_load_plan_matches_counts(spark, sf001):
    import math

    from ledgerline.plans.loads import load_plan
    from tests.compare import duck

    con = duck(sf001)
    plan = {r.loader: r for r in load_plan(spark, sf001).collect()}
    assert len(plan) == 12
    n = con.execute("SELECT count(*) FROM sale_order").fetchone()[0]
    assert (plan["sale_orders"].n_rows, plan["sale_orders"].n_batches) == (n, math.ceil(n / 100))
    assert plan["sale_orders"].call_waves == math.ceil(math.ceil(n / 100) / 5)
    n = con.execute("SELECT count(*) FROM lead_client").fetchone()[0]
    assert plan["lead_clients"].n_to_send == max(n - 10, 0)
    assert plan["lead_clients_whole_file"].n_batches == 1 and plan["lead_clients_whole_file"].max_batch_rows == n
    skew = fd.order_line_batch_skew(spark, sf001).collect()[0]
    assert plan["order_lines"].n_batches == skew.n_batches
    assert plan["order_lines"].max_batch_rows == skew.max_batch_rows
    assert plan["order_lines"].n_rows == skew.n_rows


def test_cleaners_are_idempotent_on_the_feeds(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline.functions.text import missing_to_empty, strip_control_chars, trim_unicode
    from ledgerline.plans.common import table

    notes = table(spark, sf001, "lead_note")
    cols = [c for c in notes.columns if c != "line_no"]
    for fn in (missing_to_empty, strip_control_chars, trim_unicode, lambda c: fd.clean_cell(c)):
        once = notes.select("line_no", *[fn(F.col(c)).alias(c) for c in cols])
        twice = once.select("line_no", *[fn(F.col(c)).alias(c) for c in cols])
        assert once.exceptAll(twice).count() == 0
