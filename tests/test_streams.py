"""Streaming views of the ledger: same rows as the batch views, and restarts neither lose nor double count."""

from pyspark.sql import functions as F

from ledgerline.plans import streams
from ledgerline.plans.ledger import latest_status_per_row
from ledgerline.streaming.ledger_stream import run_outcome_stream, run_status_stream
from tests.compare import assert_same, duck, rows_of_spark


def test_status_stream_matches_sql(spark, sf001):
    assert_same(streams.ledger_status_stream(spark, sf001), duck(sf001), streams.LEDGER_STATUS_STREAM_SQL)


def test_outcome_stream_matches_sql(spark, sf001):
    assert_same(streams.delivery_outcome_stream(spark, sf001), duck(sf001), streams.DELIVERY_OUTCOME_STREAM_SQL)


def _split_ledger(spark, sf001, folder, parts):
    ledger = spark.read.parquet(f"{sf001}/load_result.parquet")
    # Shuffle the arrival order so late and repeated results land in later files.
    shuffled = ledger.withColumn("__part", F.pmod(F.xxhash64("feed", "line_no", "run_seq", "logged_at"), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return ledger


def test_restart_neither_loses_nor_double_counts(spark, sf001, scratch):
    src = f"{scratch}/src"
    _split_ledger(spark, sf001, f"{scratch}/staged", 3)
    import shutil

    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    import os

    os.makedirs(src)
    shutil.copytree(f"{scratch}/staged/part0", f"{src}/part0")
    run_status_stream(spark, src + "/*", table, ckpt)
    shutil.copytree(f"{scratch}/staged/part1", f"{src}/part1")
    shutil.copytree(f"{scratch}/staged/part2", f"{src}/part2")
    run_status_stream(spark, src + "/*", table, ckpt)
    got = run_status_stream(spark, src + "/*", table, ckpt)
    expected = latest_status_per_row(spark, sf001)
    assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(expected), key=repr)


def test_outcome_restart(spark, sf001, scratch):
    _split_ledger(spark, sf001, f"{scratch}/staged", 2)
    import os
    import shutil

    src, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    os.makedirs(src)
    shutil.copytree(f"{scratch}/staged/part0", f"{src}/part0")
    run_outcome_stream(spark, src + "/*", table, ckpt)
    shutil.copytree(f"{scratch}/staged/part1", f"{src}/part1")
    got = run_outcome_stream(spark, src + "/*", table, ckpt)
    assert_same(got, duck(sf001), streams.DELIVERY_OUTCOME_STREAM_SQL)


class FailFirstRun:
    """Made-up target for the tests: refuses batch 1 on the first run only (marker file in a scratch folder)."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, batch_id, attempt, records):
        import os

        marker = os.path.join(self.folder, "second-run")
        if batch_id == 1 and not os.path.exists(marker):
            raise RuntimeError("refused")
        return [{"status": "created"}] * records.num_rows


def test_stream_follows_runs_appended_by_loads(spark, scratch):
    import os

    from ledgerline.plans.loads import FeedSpec, resume_feed

    feed = spark.range(25).select(F.col("id").alias("line_no"), F.col("id").cast("string").alias("name"))
    spec = FeedSpec("contacts", "res.partner", "import_contacts", batch_size=10, stop_on_failure=False)
    stored = f"{scratch}/ledger"
    empty = spark.createDataFrame([], "feed string, run_seq int, line_no long, batch_no long, attempts int, "
                                      "status string, error string, logged_at timestamp_ntz")
    target = FailFirstRun(scratch)
    resume_feed(spark, feed, spec, target, empty, stored)
    table, ckpt = f"{scratch}/status", f"{scratch}/ckpt"
    first = {r.line_no: r for r in run_status_stream(spark, stored, table, ckpt).collect()}
    assert len(first) == 25 and first[12].import_status == "Error: refused" and not first[12].ever_ok
    open(os.path.join(scratch, "second-run"), "w").close()
    resume_feed(spark, feed, spec, target, spark.read.parquet(stored), stored)
    second = {r.line_no: r for r in run_status_stream(spark, stored, table, ckpt).collect()}
    assert second[12].import_status == "created" and second[12].ever_ok and second[12].last_run == 2
    assert second[12].n_results == 2 and second[3].n_results == 1 and second[3].last_run == 1


def test_registered_streams_read_a_ledger_folder(spark, sf0001, scratch):
    from ledgerline.plans import streams

    spark.read.parquet(f"{sf0001}/load_result.parquet").repartition(3).write.parquet(f"{scratch}/load_result.parquet")
    for stream in (streams.ledger_status_stream, streams.delivery_outcome_stream):
        from_file, from_folder = (sorted(map(str, stream(spark, root).collect())) for root in (sf0001, scratch))
        assert from_file == from_folder and from_file
