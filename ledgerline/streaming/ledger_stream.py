"""The delivery ledger read as a stream: current status per row, and outcome counts per hour.

Both jobs are stateful streaming aggregations with no watermark, because a
late or repeated result must still count (the state is one row per feed row,
or per feed and hour). Each micro-batch's updated rows are merged into a state
table, which holds one row per key and writes only the parts that they touch.
A restart from the checkpoint replays an unfinished epoch with the same rows, so
merging them a second time changes nothing and no result is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.status import is_failed, is_ok, latest_result_key, status_text
from ledgerline.operators.state_table import merge_into, read_state

LEDGER_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("run_seq", T.IntegerType()),
    T.StructField("line_no", T.LongType()), T.StructField("batch_no", T.LongType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("logged_at", T.TimestampNTZType()),
])


def read_ledger_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet ledger files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def current_status_updates(results: DataFrame) -> DataFrame:
    """Streaming aggregate: each (feed, line_no)'s latest run, current status text, ever ok, result count."""
    return results.groupBy("feed", "line_no").agg(
        F.max("run_seq").alias("last_run"),
        F.min(latest_result_key()).alias("cur"),
        F.max(is_ok("status")).alias("ever_ok"),
        F.count(F.lit(1)).alias("n_results"),
    ).select("feed", "line_no", "last_run", status_text("cur.status", "cur.error").alias("import_status"),
             "ever_ok", "n_results")


def hourly_outcome_updates(results: DataFrame) -> DataFrame:
    """Streaming aggregate: results, successes and failures per feed and hour of recording (late rows included)."""
    return results.groupBy("feed", F.window("logged_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_results"), F.count(F.when(is_ok("status"), 1)).alias("n_ok"),
        F.count(F.when(is_failed("error"), 1)).alias("n_failed"),
    ).select("feed", F.col("w.start").alias("window_start"), "n_results", "n_ok", "n_failed")


def start_upsert_stream(updates: DataFrame, table_path: str, checkpoint_path: str, keys: list[str], name: str | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate, merging each epoch's updated rows into the state table at ``table_path``."""
    writer = (updates.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: merge_into(table_path, batch, keys))
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


STATUS_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("last_run", T.IntegerType()), T.StructField("import_status", T.StringType()),
    T.StructField("ever_ok", T.BooleanType()), T.StructField("n_results", T.LongType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_results", T.LongType()), T.StructField("n_ok", T.LongType()),
    T.StructField("n_failed", T.LongType()),
])


def run_status_stream(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every ledger file available now into the status table; return the table's current rows."""
    stream = read_ledger_stream(spark, source, file_glob, max_files_per_trigger)
    query = start_upsert_stream(current_status_updates(stream), table_path, checkpoint_path, ["feed", "line_no"])
    query.awaitTermination()
    return read_state(spark, table_path, STATUS_SCHEMA)


def run_outcome_stream(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every ledger file available now into the hourly outcome table; return its current rows."""
    stream = read_ledger_stream(spark, source, file_glob, max_files_per_trigger)
    query = start_upsert_stream(hourly_outcome_updates(stream), table_path, checkpoint_path, ["feed", "window_start"])
    query.awaitTermination()
    return read_state(spark, table_path, OUTCOME_SCHEMA)
