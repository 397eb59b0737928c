"""Run one named job from the command line (for example under spark-submit) and write its result.

    spark-submit ledgerline/cli.py property_export --tables s3://bucket/crm --out s3://bucket/out/export --format csv

Loaders are not listed here: they need the caller's ``send`` for the target system.
"""

from __future__ import annotations

import argparse

from ledgerline.plans import export, feed_audits, feeds, ledger, loads, preload, source_audits, streams
from ledgerline.session import build_session
from ledgerline.sources.feeds import write_feed

JOBS = {
    "property_export": export.property_export,
    "export_changes": export.export_changes,
    "merge_lead_exports": preload.merge_lead_exports,
    "lead_merge_candidates": preload.lead_merge_candidates,
    "order_total_check": preload.order_total_check,
    "child_row_readiness": preload.child_row_readiness,
    "live_property_core": export.live_property_core,
    "export_status_order": export.export_status_order,
    "classify_clients": export.classify_clients,
    "live_clients": export.live_clients,
    "class_by_status_counts": export.class_by_status_counts,
    "resolve_lookup_labels": export.resolve_lookup_labels,
    "source_key_validation": source_audits.source_key_validation,
    "dangling_codes_audit": source_audits.dangling_codes_audit,
    "property_type_recode_audit": source_audits.property_type_recode_audit,
    "match_key_types": source_audits.match_key_types,
    "feed_token_profile": feed_audits.feed_token_profile,
    "control_char_audit": feed_audits.control_char_audit,
    "lead_client_repeats": feed_audits.lead_client_repeats,
    "lead_person_orphans": feed_audits.lead_person_orphans,
    "proposal_lines_without_order": feed_audits.proposal_lines_without_order,
    "lead_contact_rollup": feed_audits.lead_contact_rollup,
    "lead_note_timeline": feed_audits.lead_note_timeline,
    "heavy_proposal_keys": feed_audits.heavy_proposal_keys,
    "proposal_first_seen": feeds.proposal_first_seen,
    "batch_by_group": feeds.batch_by_group,
    "order_line_batch_skew": feeds.order_line_batch_skew,
    "latest_status_per_row": ledger.latest_status_per_row,
    "duplicate_deliveries": ledger.duplicate_deliveries,
    "failed_rows_quarantine": ledger.failed_rows_quarantine,
    "retry_attempts_profile": ledger.retry_attempts_profile,
    "run_summary": ledger.run_summary,
    "ledger_reconciliation": ledger.ledger_reconciliation,
    "pending_rows": ledger.pending_rows,
    "migrated_lead_state": ledger.migrated_lead_state,
    "ledger_status_stream": streams.ledger_status_stream,
    "delivery_outcome_stream": streams.delivery_outcome_stream,
    "load_plan": loads.load_plan,
}


def run(spark, job: str, tables: str, out: str, fmt: str = "parquet") -> None:
    """Run ``job`` over ``tables`` and write its rows to ``out`` (a new path) as Parquet or headed CSV."""
    df = JOBS[job](spark, tables)
    if fmt == "csv":
        from pyspark.sql import functions as F

        write_feed(df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]), out)
    else:
        df.write.mode("errorifexists").parquet(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one ledgerline job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet source tables")
    parser.add_argument("--out", required=True, help="new output path")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    run(build_session(), args.job, args.tables, args.out, args.format)


if __name__ == "__main__":
    main()
