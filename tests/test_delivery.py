"""Delivery: every row sent once per attempt cycle, retries, error capture, stop on failure, ledger written once."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.delivery import DeliveryFailed, deliver


class FlakyTarget:
    """Made-up target for the tests: fails by batch id and attempt only, never contacts anything."""

    def __init__(self, always=(), first_n=None):
        self.always = set(always)
        self.first_n = first_n or {}

    def __call__(self, batch_id, attempt, records):
        if batch_id in self.always or attempt <= self.first_n.get(batch_id, 0):
            raise RuntimeError(f"refused batch {batch_id}")
        return [{"status": "created"} for _ in range(records.num_rows)]


def rows(spark, n=250, size=100):
    df = spark.range(n).select(F.col("id").alias("line_no"))
    return df.select("line_no", (F.col("line_no") / size).cast("long").alias("batch_id"),
                     F.create_map(F.lit("k"), F.col("line_no").cast("string")).alias("record"))


def test_success_path_keeps_records_and_batches(spark):
    ledger = deliver(rows(spark), FlakyTarget(), max_parallel=3).collect()
    assert len(ledger) == 250
    assert {r.status for r in ledger} == {"created"}
    assert all(r.record == {"k": str(r.line_no)} for r in ledger)
    assert all(r.batch_id == r.line_no // 100 for r in ledger)


def test_retry_then_success_and_exhausted(spark):
    target = FlakyTarget(always={2}, first_n={0: 2})
    got = {r.line_no: r for r in deliver(rows(spark), target, max_attempts=3, max_parallel=2).collect()}
    assert got[0].attempts == 3 and got[0].status == "created"
    assert got[150].attempts == 1
    assert got[249].attempts == 3 and got[249].status is None and "refused batch 2" in got[249].error


def test_capture_gives_each_row_the_error(spark):
    got = deliver(rows(spark), FlakyTarget(always={1})).collect()
    failed = [r for r in got if r.error]
    assert len(got) == 250 and len(failed) == 100 and {r.batch_id for r in failed} == {1}


def test_stop_on_failure_writes_ledger_then_raises(spark):
    with pytest.raises(DeliveryFailed) as info:
        deliver(rows(spark), FlakyTarget(always={1}), stop_on_failure=True)
    ledger = info.value.ledger.collect()
    assert sorted({r.batch_id for r in ledger}) == [0, 1]
    assert len([r for r in ledger if r.batch_id == 1 and r.error]) == 100


class MarkingTarget:
    """Made-up target for the tests: leaves one marker file per call in a scratch folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, batch_id, attempt, records):
        import os
        import uuid

        open(os.path.join(self.folder, f"{batch_id}-{attempt}-{uuid.uuid4().hex}"), "w").close()
        return [{"status": "created"}] * records.num_rows


def test_reading_twice_does_not_send_twice(spark, scratch):
    import os

    ledger = deliver(rows(spark), MarkingTarget(scratch))
    assert ledger.count() == 250
    ledger.collect()
    assert sorted(name.split("-")[0] for name in os.listdir(scratch)) == ["0", "1", "2"]


class TimedTarget:
    """Made-up target for the tests: records when each call starts and ends, in marker files."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, batch_id, attempt, records):
        import os
        import time

        start = time.time()
        time.sleep(0.05)
        with open(os.path.join(self.folder, f"{batch_id}-{attempt}"), "w") as f:
            f.write(f"{start} {time.time()}")
        return [{"status": "created"}] * records.num_rows


def test_concurrency_cap(spark, scratch):
    import os

    ledger = deliver(rows(spark, 1000, 10), TimedTarget(scratch), max_parallel=3)
    assert ledger.count() == 1000
    spans = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name)) as f:
            spans.append(tuple(float(x) for x in f.read().split()))
    assert len(spans) == 100
    events = sorted([(s, 1) for s, _ in spans] + [(e, -1) for _, e in spans])
    live = peak = 0
    for _, step in events:
        live += step
        peak = max(peak, live)
    assert 1 < peak <= 3


def test_union_results_keeps_repeats(spark):
    from ledgerline.operators.delivery import union_results

    a = deliver(rows(spark, 10, 5), FlakyTarget())
    assert union_results(a, a, a).count() == 30


class OddReplies:
    """Made-up target for the tests: batch 0 gets too few results, batch 1 non-record results, batch 2 is fine."""

    def __call__(self, batch_id, attempt, records):
        if batch_id == 0:
            return [{"status": "created"}]
        if batch_id == 1:
            return list(range(records.num_rows))
        return [{"status": 1, "error": None}] * records.num_rows


def test_bad_replies_become_batch_errors(spark):
    got = {r.line_no: r for r in deliver(rows(spark), OddReplies(), max_attempts=2).collect()}
    assert len(got) == 250
    assert got[0].status is None and "1 results for 100 records" in got[0].error and got[0].attempts == 2
    assert got[150].status is None and "not a record" in got[150].error
    assert got[249].status == "1" and got[249].error is None


class RecordingTarget:
    """Made-up target for the tests: checks the records it would send, with missing values as false."""

    def __call__(self, batch_id, attempt, records):
        from ledgerline.operators.delivery import batch_records

        sent = batch_records(records, null_as=False)
        assert all(set(r) == {"k", "maybe"} for r in sent)
        assert all(r["maybe"] is False for r in sent if int(r["k"]) % 2)
        return [{"status": "created"}] * len(sent)


def test_batch_records_send_missing_as_false(spark):
    df = spark.range(20).select(
        F.col("id").alias("line_no"), (F.col("id") / 10).cast("long").alias("batch_id"),
        F.create_map(F.lit("k"), F.col("id").cast("string"), F.lit("maybe"),
                     F.when(F.col("id") % 2 == 0, F.lit("yes"))).alias("record"))
    got = deliver(df, RecordingTarget()).collect()
    assert len(got) == 20 and {r.status for r in got} == {"created"}


class RowReplies:
    """Made-up target for the tests: accepts rows with an empty error, and rejects line 5 only."""

    def __call__(self, batch_id, attempt, records):
        lines = records.column("line_no").to_pylist()
        return [{"error": "no such client"} if n == 5 else {"status": "created", "error": ""} for n in lines]


def test_errors_of_rows_do_not_stop_a_run(spark):
    got = deliver(rows(spark), RowReplies(), stop_on_failure=True).collect()
    assert len(got) == 250 and not any(r.call_failed for r in got)
    assert [r.line_no for r in got if r.error] == [5]


class FailsAt(MarkingTarget):
    """Made-up target for the tests: fails one batch and notes the time of each call."""

    def __init__(self, folder, batch):
        super().__init__(folder)
        self.batch = batch

    def __call__(self, batch_id, attempt, records):
        import os
        import time

        if batch_id == self.batch:
            raise RuntimeError("lost connection")
        with open(os.path.join(self.folder, str(batch_id)), "w") as f:
            f.write(f"{time.time()} {os.getpid()}")
        return [{"status": "created"}] * records.num_rows


def test_stopped_run_keeps_the_ranges_before_it(spark, scratch):
    import os

    import pytest

    from ledgerline.operators.delivery import DeliveryFailed

    with pytest.raises(DeliveryFailed, match="batch 17 failed") as stopped:
        deliver(rows(spark, 300, 10), FailsAt(scratch, 17), stop_on_failure=True, commit_batches=5)
    sent = {r.batch_id for r in stopped.value.ledger.where("NOT call_failed").collect()}
    assert sent == set(range(17)) == set(map(int, os.listdir(scratch)))
    times = [float(open(os.path.join(scratch, str(i))).read().split()[0]) for i in range(17)]
    assert times == sorted(times)  # one at a time, in order


def test_senders_get_even_shares(spark, scratch):
    ledger = deliver(rows(spark, 800, 10), MarkingTarget(scratch), max_parallel=5)
    files = ledger.select("batch_id", F.input_file_name().alias("f")).distinct().groupBy("f").count().collect()
    assert [r["count"] for r in files] == [16] * 5


class LostAt(MarkingTarget):
    """Made-up target for the tests: notes each row sent, and ends its process at one batch, as a lost machine would."""

    def __init__(self, folder, batch=None):
        super().__init__(folder)
        self.batch = batch

    def __call__(self, batch_id, attempt, records):
        import os

        from ledgerline.operators.delivery import call_key

        if batch_id == self.batch:
            os._exit(1)
        with open(os.path.join(self.folder, call_key(records)), "x") as f:
            f.write(" ".join(map(str, records.column("line_no").to_pylist())))
        return [{"status": "created"}] * records.num_rows


def test_a_run_lost_midway_is_resumed_from_the_stored_ledger(spark, scratch):
    import os

    from ledgerline.plans.loads import FeedSpec, resume_feed
    from ledgerline.streaming.ledger_stream import LEDGER_SCHEMA

    feed = spark.range(100).select(F.col("id").alias("line_no"), F.col("id").cast("string").alias("name"))
    spec, stored = FeedSpec("contacts", "res.partner", "import_contacts", batch_size=10), f"{scratch}/ledger"
    sent = []
    for run in ("first", "second"):
        os.mkdir(f"{scratch}/{run}")
    with pytest.raises(Exception, match="(?i)worker|crash|exit"):
        resume_feed(spark, feed, spec, LostAt(f"{scratch}/first", 5), spark.createDataFrame([], LEDGER_SCHEMA), stored, commit_batches=2)
    kept = spark.read.parquet(stored)
    assert sorted(r.line_no for r in kept.collect()) == list(range(40)) and kept.columns == LEDGER_SCHEMA.names
    rest = resume_feed(spark, feed, spec, LostAt(f"{scratch}/second"), kept, stored, commit_batches=2)
    assert sorted((r.run_seq, r.line_no, r.status, r.record["name"]) for r in rest.collect()) == [(2, i, "created", str(i)) for i in range(40, 100)]
    for run in ("first", "second"):  # each call has its own key, and the second run sends nothing that is in the ledger
        sent.append(sorted(int(n) for name in os.listdir(f"{scratch}/{run}") for n in open(f"{scratch}/{run}/{name}").read().split()))
    assert sent == [list(range(50)), list(range(40, 100))]
    assert resume_feed(spark, feed, spec, LostAt(f"{scratch}/second"), spark.read.parquet(stored), stored).collect() == []


def test_a_repeated_call_has_the_same_key(spark):
    class Keys:
        """Made-up target for the tests: answers with the key of the call, after one failure."""

        def __call__(self, batch_id, attempt, records):
            from ledgerline.operators.delivery import call_key

            if attempt == 1:
                raise RuntimeError(call_key(records))
            return [{"status": call_key(records)}] * records.num_rows

    from ledgerline.operators.delivery import Journal
    import tempfile

    path = tempfile.mkdtemp(prefix="ledgerline-test-", dir="/tmp")
    once = {r.batch_id: r.error for r in deliver(rows(spark), Keys(), journal=Journal(f"{path}/a", "f", 1)).collect()}
    again = {r.batch_id: r.error for r in deliver(rows(spark), Keys(), journal=Journal(f"{path}/a", "f", 2)).collect()}
    assert len({*once.values(), *again.values()}) == 6


class RefuseLines:
    """Made-up target for the tests: refuses every call that holds one of the given lines."""

    def __init__(self, lines):
        self.lines = set(lines)

    def __call__(self, batch_id, attempt, records):
        if self.lines & set(records.column("line_no").to_pylist()):
            raise RuntimeError("refused")
        return [{"status": "created"}] * records.num_rows


def test_failed_batches_are_halved_down_to_the_rejected_rows(spark):
    got = {r.line_no: r for r in deliver(rows(spark, 105), RefuseLines({0, 104}), halve_by="line_no", max_parallel=2).collect()}
    assert len(got) == 105 and [n for n, r in got.items() if r.error] == [n for n in got if n in (0, 104)]
    # 100 rows: 50, 25, 12, 6, 3, 1. Five rows: 2 and 3, of which the last are 1 and 2, then 1 and 1.
    assert [got[n].attempts for n in (0, 99, 100, 102, 103, 104)] == [7, 2, 2, 3, 4, 4]


def test_halves_never_split_a_unit(spark):
    units = rows(spark, 90).withColumn("unit", (F.col("line_no") / 30).cast("int"))
    got = deliver(units, RefuseLines({35}), halve_by="unit", order=("unit", "line_no")).collect()
    assert len(got) == 90 and {r.line_no for r in got if r.error} == set(range(30, 60))


def test_a_stop_on_failure_ends_the_halving_too(spark):
    with pytest.raises(DeliveryFailed) as info:
        deliver(rows(spark, 150), RefuseLines({1}), halve_by="line_no", stop_on_failure=True)
    assert sorted((r.line_no, r.status) for r in info.value.ledger.collect()) == [(0, "created"), (1, None)]


class FailsTwice(MarkingTarget):
    """Made-up target for the tests: notes the time of each call, and fails the first two for every batch."""

    def __call__(self, batch_id, attempt, records):
        import os
        import time

        with open(os.path.join(self.folder, f"{batch_id}-{attempt}"), "x") as f:
            f.write(str(time.time()))
        if attempt < 3:
            raise RuntimeError("busy")
        return [{"status": "created"}] * records.num_rows


def test_other_batches_are_sent_while_one_waits_for_its_next_attempt(spark, scratch):
    import os

    got = deliver(rows(spark, 200, 10), FailsTwice(scratch), max_parallel=2, max_attempts=3, retry_delay=1.0, commit_batches=5).collect()
    assert sorted((r.line_no, r.attempts, r.status) for r in got) == [(i, 3, "created") for i in range(200)]
    at = {tuple(map(int, name.split("-"))): float(open(os.path.join(scratch, name)).read()) for name in os.listdir(scratch)}
    assert len(at) == 60
    assert all(at[b, n + 1] - at[b, n] >= 1.0 for b in range(20) for n in (1, 2))
    for part in (range(10), range(10, 20)):
        assert max(at[b, 1] for b in part) < min(at[b, 2] for b in part)


@pytest.mark.parametrize("held_bytes", [64 << 20, 1])
def test_a_sender_keeps_failed_batches_until_they_are_settled(spark, monkeypatch, held_bytes):
    from ledgerline.operators import delivery

    monkeypatch.setattr(delivery, "HELD_BYTES", held_bytes)
    ledger = deliver(rows(spark, 1000), FlakyTarget(always={4}, first_n={0: 2, 3: 1}), max_parallel=2, max_attempts=3, retry_delay=0.5)
    got = ledger.withColumn("file", F.input_file_name()).collect()
    assert len(got) == 1000 and all(r.record == {"k": str(r.line_no)} for r in got)
    assert {(r.batch_id, r.attempts, r.status) for r in got} == {
        (b, {0: 3, 3: 2, 4: 3}.get(b, 1), None if b == 4 else "created") for b in range(10)}
    assert len({r.file for r in got}) == 2  # one file for each sender: the rows were not read and dealt out again


class MemoryHeld:
    """Made-up target for the tests: answers with the megabytes that its process holds in Arrow tables."""

    def __call__(self, batch_id, attempt, records):
        import pyarrow as pa

        return [{"status": str(pa.total_allocated_bytes() >> 20)}] * records.num_rows


def test_a_large_batch_is_not_held_in_memory(spark, monkeypatch):
    from ledgerline.operators import delivery

    monkeypatch.setattr(delivery, "HELD_BYTES", 1 << 20, raising=False)
    big = rows(spark, 60000, 60000).withColumn("record", F.create_map(F.lit("k"), F.repeat(F.col("line_no").cast("string"), 100)))
    got = deliver(big, MemoryHeld())
    assert got.where(F.col("record")["k"] == F.repeat(F.col("line_no").cast("string"), 100)).count() == 60000  # about 29 MB
    assert max(int(r.status) for r in got.select("status").distinct().collect()) < 15


def test_a_large_batch_is_halved_like_a_small_one(spark, monkeypatch):
    from ledgerline.operators import delivery

    expected = deliver(rows(spark, 105), RefuseLines({0, 104}), halve_by="line_no").drop("logged_at").collect()
    monkeypatch.setattr(delivery, "HELD_BYTES", 1, raising=False)
    got = deliver(rows(spark, 105), RefuseLines({0, 104}), halve_by="line_no").drop("logged_at").collect()
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_a_run_takes_no_jobs_to_find_its_ranges(spark):
    from compare import jobs_of

    assert jobs_of(spark, lambda: deliver(rows(spark), FlakyTarget())) <= 4  # rows prepared, ledger begun, batches dealt out, batches sent
