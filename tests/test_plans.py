"""Plan shape: no Python in cleaning, pruned scans, lookups without shuffles, map-side aggregation."""

from ledgerline.plans import export, feed_audits, feeds, ledger


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    for fn in (feeds.clean_feed_cells, feeds.trim_unicode, feeds.trim_or_missing, feeds.to_text_cells,
               feeds.feed_records_json):
        text = plan(fn(spark, sf001))
        assert "EvalPython" not in text and "Exchange" not in text, fn.__name__
    text = plan(feeds.strip_control_chars(spark, sf001))
    assert "ReadSchema: struct<line_no:bigint,author:string,subject:string,body:string>" in text


def test_lookups_do_not_shuffle_clients(spark, sf001):
    text = plan(export.resolve_lookup_labels(spark, sf001))
    assert text.count("BroadcastHashJoin") == 11 and "SortMergeJoin" not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(ledger.pending_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,lead_note)" in text


def test_aggregates_combine_map_side(spark, sf001):
    for fn in (feed_audits.proposal_lines_without_order, feed_audits.feed_token_profile, ledger.run_summary):
        assert "partial_count" in plan(fn(spark, sf001)) or "partial_sum" in plan(fn(spark, sf001)), fn.__name__


def test_row_numbers_use_partitioned_windows(spark, sf001):
    import re

    from ledgerline.plans import feeds

    text = plan(feeds.feed_row_ids(spark, sf001))
    assert re.search(r"Window \[row_number\(\) windowspecdefinition\(__pos_bucket", text)
    lines = text.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(singles) == 1
    assert "HashAggregate" in lines[singles[0] + 1] and "count(1)" in lines[singles[0] + 1]
