"""The ledger's streaming jobs, run over the ledger table of a tables folder until all of it has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.common import failed_sql, ok_sql
from ledgerline.plans.ledger import LATEST_STATUS_PER_ROW_SQL
from ledgerline.session import new_output_path
from ledgerline.streaming.ledger_stream import run_outcome_stream, run_status_stream

# A pattern, since a stream can not read a path that is a single file. It matches a file and a folder alike.
LEDGER_TABLE = "load_result.parque[t]"


def ledger_status_stream(spark: SparkSession, root: str, table_path: str | None = None,
                         checkpoint_path: str | None = None) -> DataFrame:
    """Each delivered row's current status, maintained from the ledger read as a stream."""
    table_path = table_path or new_output_path(spark, "ledger_status")
    checkpoint_path = checkpoint_path or new_output_path(spark, "ledger_status_checkpoint")
    return run_status_stream(spark, f"{root}/{LEDGER_TABLE}", table_path, checkpoint_path)


LEDGER_STATUS_STREAM_SQL = LATEST_STATUS_PER_ROW_SQL


def delivery_outcome_stream(spark: SparkSession, root: str, table_path: str | None = None,
                            checkpoint_path: str | None = None) -> DataFrame:
    """Delivery results per feed and hour of recording, from the ledger read as a stream."""
    table_path = table_path or new_output_path(spark, "delivery_outcomes")
    checkpoint_path = checkpoint_path or new_output_path(spark, "delivery_outcomes_checkpoint")
    return run_outcome_stream(spark, f"{root}/{LEDGER_TABLE}", table_path, checkpoint_path)


DELIVERY_OUTCOME_STREAM_SQL = f"""SELECT feed, date_trunc('hour', logged_at) AS window_start, count(*)::BIGINT AS n_results,
  count(*) FILTER (WHERE {ok_sql()})::BIGINT AS n_ok, count(*) FILTER (WHERE {failed_sql()})::BIGINT AS n_failed
FROM load_result GROUP BY ALL"""
