"""Loaders end to end with a made-up target: CSV in, batches sent, statuses written, resume after failure."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_unicode
from ledgerline.plans.loads import FEEDS, FeedSpec, load_grouped_feed, migrate_leads, resend_failed_rows, resume_lead_history


class RefuseBatches:
    """Made-up target for the tests: refuses the listed batch ids, accepts everything else."""

    def __init__(self, refused=()):
        self.refused = set(refused)

    def __call__(self, batch_id, attempt, records):
        if batch_id in self.refused:
            raise RuntimeError("refused")
        return [{"status": " created "}] * records.num_rows


def write_csv(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿Name,Zip,Note\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_resumed_history_load_continues_from_its_own_runs(spark, sf0001, scratch):
    run = lambda refused: [r.line_no for r in resume_lead_history(
        spark, sf0001, RefuseBatches(refused), f"{scratch}/ledger", raise_on_failure=False).where("status IS NOT NULL").collect()]
    first, second = run({1}), run(())
    assert len(first) == 100 and second and not set(first) & set(second)
    assert run(()) == []


def test_every_loader_has_settings():
    assert {"companies", "addresses", "individuals", "properties", "site_surveys", "lead_clients", "lead_persons",
            "lead_services", "lead_history", "opportunities", "sale_orders", "order_lines"} <= set(FEEDS)
    assert FEEDS["order_lines"].max_parallel == 7 and FEEDS["order_lines"].max_attempts == 3
    assert FEEDS["addresses"].batch_size == 1000 and not FEEDS["addresses"].stop_on_failure


def test_command_line_runner_writes_a_job(spark, sf001, scratch):
    from ledgerline.cli import JOBS, run

    assert "property_export" in JOBS and "load_plan" in JOBS
    run(spark, "run_summary", sf001, f"{scratch}/summary")
    assert spark.read.parquet(f"{scratch}/summary").count() > 0
    run(spark, "lead_client_repeats", sf001, f"{scratch}/repeats", "csv")
    assert spark.read.option("header", True).csv(f"{scratch}/repeats").columns[0] == "crm_client_id"


def test_grouped_loader_keeps_groups_whole(spark):
    # Made-up order lines for the test: scattered keys, padded and blank ids.
    keys = ["B", "A", " B ", "", None, "C", "A", "b"]
    df = spark.createDataFrame([(i, k, f"item {i}") for i, k in enumerate(keys)], "line_no long, key string, item string")
    spec = FeedSpec("lines", "sale.order", "import_lines", batch_size=2, stop_on_failure=False, exclude=("line_no",))
    got = {r.line_no: r for r in load_grouped_feed(df, spec, RefuseBatches(), "key").collect()}
    assert {i: (got[i].group_seq, got[i].batch_id) for i in got} == {
        0: (0, 0), 1: (1, 0), 2: (0, 0), 3: (2, 1), 4: (2, 1), 5: (3, 1), 6: (1, 0), 7: (4, 2)}
    try:
        load_grouped_feed(df, spec, RefuseBatches(), "missing")
    except ValueError as exc:
        assert "absent" in str(exc)
    else:
        raise AssertionError("a missing key column must fail")


def test_site_surveys_are_sent_without_control_characters(spark, sf001):
    from ledgerline.plans.loads import load_site_surveys

    rows = load_site_surveys(spark, sf001, RefuseBatches()).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/site_survey.parquet").count() > 0
    assert not any(c < " " and c not in "\t\n\r" for r in rows for text in r.record.values() for c in text)


def test_rejected_order_lines_are_kept_with_their_place(spark, scratch):
    from ledgerline.plans.loads import load_order_lines_csv

    # Made-up order lines for the test: one row has a cell too many, and one cell holds a line break.
    with open(f"{scratch}/lines.csv", "w") as f:
        f.write('crm_proposal_id,item\nB,"1\n2"\nA,4,extra\nB, 3 \nC\n')
    got = {r.row_pos: r for r in load_order_lines_csv(spark, f"{scratch}/lines.csv", RefuseBatches(), f"{scratch}/rejects").collect()}
    assert {i: (r.group_seq, r.record and r.record["item"], r.error) for i, r in got.items()} == {
        0: (0, "1\n2", None), 1: (None, None, "too many cells"), 2: (0, "3", None), 3: (1, "", None)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [(1, "too many cells", "A,4,extra")]


def test_a_status_file_decides_what_is_sent(spark, scratch):
    from ledgerline.plans.loads import reload_csv_feed

    # Made-up export for the test.
    with open(f"{scratch}/feed.csv", "w") as f:
        f.write("Name,Import Status\nd,created\nc,\nb,Error: refused\na, updated \nNULL,\n")
    spec = FeedSpec("contacts", "res.partner", "import_contacts", batch_size=2, stop_on_failure=False)
    load = lambda source, target, out: {r.send_pos: (r.batch_id, r.record, r.import_status) for r in reload_csv_feed(
        spark, source, spec, target, out, [F.col("Name").asc_nulls_last()]).collect()}
    assert load(f"{scratch}/feed.csv", RefuseBatches({1}), f"{scratch}/once") == {
        0: (None, None, " updated "), 1: (0, {"Name": "b"}, "created"), 2: (0, {"Name": "c"}, "created"), 3: (None, None, "created"),
        4: (1, {"Name": ""}, "Error: refused")}
    assert [r[2] for _, r in sorted(load(f"{scratch}/once", RefuseBatches(), f"{scratch}/twice").items())] == [" updated "] + ["created"] * 4
    with pytest.raises(ValueError, match="absent"):
        reload_csv_feed(spark, f"{scratch}/feed.csv", spec, RefuseBatches(), f"{scratch}/x", status_col="Status")


def test_resending_again_sends_only_what_is_still_failed(spark, odd_dir, scratch):
    path = f"{scratch}/ledger"
    first = resend_failed_rows(spark, odd_dir, RefuseBatches({0}), path)
    failed = {(r.feed, r.line_no) for r in first.where("status IS NULL").collect()}
    assert 0 < len(failed) <= first.count()
    second = resend_failed_rows(spark, odd_dir, RefuseBatches(), path).collect()
    assert {(r.feed, r.line_no) for r in second} == failed and {r.calls for r in second} == {1}
    assert resend_failed_rows(spark, odd_dir, RefuseBatches(), path).count() == 0


def test_nothing_is_sent_for_leads_that_were_refused(spark, odd_dir, scratch):
    path = f"{scratch}/ledger"
    found = migrate_leads(spark, odd_dir, RefuseBatches(range(1000)), path)
    counts = {(r.feed, r.outcome): r["count"] for r in found.groupBy("feed", "outcome").count().collect()}
    assert counts.pop(("lead_client", "failed")) == spark.read.parquet(f"{odd_dir}/lead_client.parquet").count()
    assert {outcome for _, outcome in counts} == {"held", "orphan"}
    assert {r.feed for r in spark.read.parquet(path).select("feed").distinct().collect()} == {"lead_client"}


def test_source_keys_are_checked_in_few_jobs(spark, sf0001):
    from compare import jobs_of

    from ledgerline.plans.source_audits import validate_source_keys

    assert jobs_of(spark, lambda: validate_source_keys(spark, sf0001)) <= 8  # four tables opened, then one grouping and one sum


def test_the_number_of_a_run_is_found_while_it_is_sent(spark, sf0001, monkeypatch):
    import threading

    from ledgerline.plans import loads

    sending, find, load = threading.Event(), loads.next_run_seq, loads.sale_order_ledger

    def find_later(stored, feed):
        assert sending.wait(60)
        return find(stored, feed)

    def load_now(*args):
        sending.set()
        return load(*args, retry_delay=0.0)

    monkeypatch.setattr(loads, "next_run_seq", find_later)
    monkeypatch.setattr(loads, "sale_order_ledger", load_now)
    stored = spark.read.parquet(f"{sf0001}/load_result.parquet")
    got = loads.union_ledgers(spark, sf0001, lambda batch_id, attempt, records: [{"status": "created"}] * records.num_rows)
    assert got.where(f"feed = 'sale_order' AND run_seq = {find(stored, 'sale_order')}").count() == spark.read.parquet(f"{sf0001}/sale_order.parquet").count()
