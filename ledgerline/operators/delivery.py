"""Delivering batches to a target system and keeping a ledger of the results.

``deliver`` sends each batch of rows in one call to a caller-supplied ``send``
function, from Spark tasks:

* The rows of one batch are brought together by a hash shuffle on the batch
  id and streamed to the task in (batch, order) order as Arrow record batches,
  so no batch is packed into a single row. A batch too large to hold in memory waits in a
  file of the task, which ``send`` gets as a memory-mapped table.
* The prepared rows are written once, in a folder for each range. Ranges of batches are then sent one after
  the other, and each range's results are committed to the ledger before the next
  range begins. A lost executor resends at most the batches of one range, and a
  failed job leaves the results of all earlier ranges in the ledger.
* The number of calls in flight is at most the number of tasks that send a range,
  i.e. ``max_parallel``, and batches are dealt to them in turn. With ``max_parallel=1``
  one task sorts the range and sends its batches in order.
* Failed calls are retried at least ``retry_delay`` seconds apart. Parallel senders keep the batch and send others meanwhile. What is
  not due when a range ends is sent again together with a later one, and joins the ledger once it is settled; only the last range waits for it.
  Where batches go in order, or a failure stops the run, the task waits at once. With ``halve_by`` it waits too, and a batch whose call
  still fails is sent again in two halves, and so on, until only single units stay failed.
* A failed call gives every row of its batch the same error and ``call_failed``. An
  error that the target returns for single rows is an ordinary result. With
  ``stop_on_failure`` a task stops sending after its first failed call, no later
  range is sent, and ``deliver`` raises ``DeliveryFailed`` after the ledger has been written.
* The ledger is written to a new path and read back: reading the returned
  DataFrame again never sends again. With a ``Journal`` each range joins the stored ledger
  of all runs as soon as it is sent, so whatever ends a run, the next one sends only the rest.

Delivery is at least once: if an executor is lost mid-task, Spark re-runs the
task and its batches are sent again. Keep speculation off. Each call has a key, made from the
run and the keys of its rows (``call_key(records)``): it is the same when a call is sent again and differs
between runs and batches, so a target can drop repeats by it. Batch ids begin at 0 in every run and can't serve for that.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import new_output_path

# ``send(batch_id, attempt, records)`` returns one result per record (a dict with an
# optional ``status`` or ``error``) or raises; ``records`` is a pyarrow Table.
Send = Callable[[int, int, pa.Table], Sequence[dict]]

RESULT_FIELDS = (
    T.StructField("attempts", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("logged_at", T.TimestampNTZType(), True),
    T.StructField("call_failed", T.BooleanType(), True),
)


# Marks the one row that a sender returns for a batch that is to be sent again; it never reaches the ledger.
SEND_AGAIN = "__send_again"

# A batch with more bytes than this is kept in a file while it is sent.
HELD_BYTES = 64 << 20


class DeliveryFailed(RuntimeError):
    """A batch failed in a run that stops on failure. The ledger was written before this was raised."""

    def __init__(self, message: str, ledger: DataFrame, ledger_path: str):
        super().__init__(message)
        self.ledger = ledger
        self.ledger_path = ledger_path


@dataclass(frozen=True)
class Journal:
    """The stored ledger that a run's results join range by range: its folder, and the run's feed, number and row key."""

    path: str
    feed: str
    run_seq: int
    key: str = "line_no"


@dataclass(frozen=True)
class _Plan:
    send: Send
    run: str
    keys: tuple
    batch_col: str
    out_names: tuple
    max_attempts: int
    retry_delay: float
    stop_on_failure: bool
    halve_by: str | None = None
    retry_later: bool = False
    settle: bool = False  # wait for all batches that are to be sent again
    earlier: Mapping[int, tuple[int, float]] = field(default_factory=dict)  # by batch, for those sent before: calls made, seconds until the next


class _BatchRows:
    """The rows of one batch, added as they arrive, sent as one table and then taken piece by piece for the ledger.

    Beyond ``limit`` bytes they are kept in a file.
    """

    def __init__(self, limit: int):
        self.held: list[pa.RecordBatch] = []
        self.limit = limit
        self.size = 0
        self.file = self.writer = self.rest = None

    def add(self, rows: pa.RecordBatch) -> None:
        self.size += rows.nbytes
        self.held.append(rows)
        if self.size <= self.limit:
            return
        if self.file is None:
            folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            self.file = tempfile.NamedTemporaryFile(dir=folder or None, prefix="batch-", suffix=".arrow")
            self.writer = pa.ipc.new_file(self.file.name, rows.schema)
        for part in self.held:
            self.writer.write_batch(part)
        self.held = []

    def table(self) -> pa.Table:
        self.rest = None
        if self.file is None:
            self.pieces = iter(self.held)
            return pa.Table.from_batches(self.held)
        self.writer.close()
        self.pieces = self._stored()
        return pa.ipc.open_file(pa.memory_map(self.file.name)).read_all()

    def _stored(self) -> Iterator[pa.RecordBatch]:
        with pa.OSFile(self.file.name) as source:
            reader = pa.ipc.open_file(source)
            for i in range(reader.num_record_batches):
                yield reader.get_batch(i)

    def take(self, n: int) -> Iterator[pa.RecordBatch]:
        """The next ``n`` rows."""
        while n:
            if not self.rest:
                self.rest = next(self.pieces)
            part = self.rest.slice(0, n)
            self.rest = self.rest.slice(part.num_rows)
            n -= part.num_rows
            yield part

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def _text(value) -> str | None:
    return None if value is None else str(value)


def _parse_results(results, n: int) -> tuple[pa.Array, pa.Array]:
    """Status and error of each record; a reply of the wrong shape or length is an error of the whole call."""
    results = list(results)
    if len(results) != n:
        raise ValueError(f"target returned {len(results)} results for {n} records")
    for r in results:
        if not isinstance(r, Mapping):
            raise ValueError(f"target returned a result that is not a record: {r!r}")
    return tuple(pa.array((_text(r.get(name)) for r in results), pa.string(), size=n) for name in ("status", "error"))


def _call_with_retry(plan: _Plan, batch_id: int, records: pa.Table, made: int):
    """Returns (attempts, (statuses, errors) or None, error text or None)."""
    error = None
    last = made + 1 if plan.retry_later else plan.max_attempts
    for attempt in range(made + 1, last + 1):
        try:
            return attempt, _parse_results(plan.send(batch_id, attempt, records), records.num_rows), None
        except Exception as exc:  # any failure of the call counts, as with a lost connection
            error = str(exc) or type(exc).__name__
            if attempt < last and plan.retry_delay > 0:
                time.sleep(plan.retry_delay)
    return last, None, error


def call_key(records: pa.Table) -> str:
    """The key of the call that sends ``records``, for targets that drop repeated calls."""
    return records.schema.metadata[b"call_key"].decode()


def _with_call_key(plan: _Plan, rows: pa.Table) -> pa.Table:
    digest = hashlib.sha256(plan.run.encode())
    for key in plan.keys:
        digest.update(b"\n")
        for chunk in rows.column(key).chunks:
            digest.update("".join(f"{value!r}," for value in chunk.to_pylist()).encode())
    return rows.replace_schema_metadata({**(rows.schema.metadata or {}), b"call_key": digest.hexdigest().encode()})


def _ledger_batches(plan: _Plan, pieces: Iterator[pa.RecordBatch], attempts: int, results, error, again: bool = False):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    names = [*plan.out_names, *(f.name for f in RESULT_FIELDS), SEND_AGAIN]
    done = 0
    for rows in pieces:
        n = rows.num_rows
        status, errors = (pa.nulls(n, pa.string()), pa.repeat(error, n)) if results is None else (r.slice(done, n) for r in results)
        done += n
        cols = [rows.column(name) for name in plan.out_names]
        cols += [pa.repeat(pa.scalar(attempts, pa.int32()), n), status, errors, pa.repeat(pa.scalar(now, pa.timestamp("us")), n),
                 pa.repeat(results is None, n), pa.repeat(again, n)]
        yield pa.RecordBatch.from_arrays(cols, names=names)


def _outcomes(plan: _Plan, batch_id: int, rows: pa.Table, made: int = 0, earlier: int = 0):
    """Send ``rows`` and yield (rows, attempts, results, error), in halves if the call fails and units can be told apart.

    ``made`` counts the calls before this one. ``attempts`` counts every call that carried the rows, those of larger parts (``earlier``) included.
    """
    attempts, results, error = _call_with_retry(plan, batch_id, _with_call_key(plan, rows), made)
    attempts += earlier
    if results is None and plan.halve_by:
        units = rows.column(plan.halve_by).to_numpy()
        starts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist()]
        if len(starts) > 1:
            middle = starts[len(starts) // 2]
            yield from _outcomes(plan, batch_id, rows.slice(0, middle), earlier=attempts)
            yield from _outcomes(plan, batch_id, rows.slice(middle), earlier=attempts)
            return
    yield rows, attempts, results, error


def _sender(plan: _Plan):
    def run(batches):
        began = time.monotonic()
        pending = None
        current = None
        stopped = False
        waiting = []  # batches to send again: when they are due, batch id, rows, calls made, last error

        def send(batch_id, batch, made):
            nonlocal stopped
            kept = False
            try:
                for rows, attempts, results, error in _outcomes(plan, batch_id, batch.table(), made):
                    if plan.retry_later and results is None and attempts < plan.max_attempts:
                        kept = True
                        waiting.append((time.monotonic() + plan.retry_delay, batch_id, batch, attempts, error))
                        return
                    stopped = stopped or (results is None and plan.stop_on_failure)
                    yield from _ledger_batches(plan, batch.take(rows.num_rows), attempts, results, error)
                    if stopped:
                        return
            finally:
                if not kept:
                    batch.close()

        def send_due():
            now = time.monotonic()
            due = [w for w in waiting if w[0] <= now]
            waiting[:] = [w for w in waiting if w[0] > now]
            for _, batch_id, batch, made, _ in due:
                yield from send(batch_id, batch, made)

        def flush():
            if pending is None or stopped:
                return
            made, wait = plan.earlier.get(int(current), (0, 0.0))
            if began + wait > time.monotonic():
                waiting.append((began + wait, int(current), pending, made, None))
            else:
                yield from send(int(current), pending, made)
            yield from send_due()

        for rb in batches:
            if stopped or rb.num_rows == 0:
                continue
            ids = rb.column(plan.batch_col).to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            for start, end in zip(bounds[:-1], bounds[1:]):
                if ids[start] != current:
                    yield from flush()
                    pending = _BatchRows(HELD_BYTES - sum(w[2].size for w in waiting if w[2].file is None))
                    current = ids[start]
                    if stopped:
                        break
                pending.add(rb.slice(start, end - start))
        yield from flush()
        while waiting and plan.settle:
            time.sleep(max(0.0, min(w[0] for w in waiting) - time.monotonic()))
            yield from send_due()
        for _, _, batch, made, error in waiting:
            yield from _ledger_batches(plan, batch.take(1), made, None, error, again=True)
            batch.close()

    return run


def _one_of(column: str, ids: Collection[int]) -> Column:
    """``column`` is one of ``ids``, as one expression: a range may send hundreds of batches again, and a column object for each takes long."""
    return F.expr(f"`{column}` IN ({', '.join(map(str, sorted(ids)))})") if ids else F.lit(False)


def deliver(rows: DataFrame, send: Send, *, keys: Sequence[str] = ("line_no",), order: Sequence[str] = ("line_no",),
            record: str = "record", batch_col: str = "batch_id", keep: Sequence[str] = (), max_parallel: int = 1,
            max_attempts: int = 1, retry_delay: float = 0.0, stop_on_failure: bool = False,
            ledger_path: str | None = None, commit_batches: int = 100, journal: Journal | None = None,
            halve_by: str | None = None) -> DataFrame:
    """Send ``rows`` batch by batch and return the written ledger.

    The ledger is committed after every ``commit_batches`` batches of each sender.

    ``rows`` needs ``batch_col``, the ``keys`` that identify a row, the ``order``
    columns that order rows inside a batch, and the ``record`` column that is
    sent. The ledger has the keys, the ``keep`` columns, the batch id, the
    record, and attempts, status, error, logged_at and call_failed: one row per row sent.
    Rows of batches never sent (after a stop) are absent. With a ``journal`` the results are written to
    the stored ledger only, and the returned rows are put together from it, without ``call_failed``.

    ``halve_by`` names a column of numbers that tells the units of a batch apart, such as rows or whole groups. ``order`` must keep a
    unit's rows together. Then ``attempts`` counts all calls that carried a row.
    """
    if max_parallel < 1 or max_attempts < 1:
        raise ValueError("max_parallel and max_attempts must be at least 1")
    spark = rows.sparkSession
    out_names = tuple(dict.fromkeys([*keys, *keep, batch_col, record]))
    needed = list(dict.fromkeys([*out_names, *order, *([halve_by] if halve_by else [])]))
    step = commit_batches * max_parallel
    prepared = new_output_path(spark, "prepared_rows")
    ranged = rows.where(F.col(batch_col).isNotNull()).select(*needed, F.floor(F.col(batch_col) / step).cast("int").alias("commit_range"))
    found = Observation()
    ranged.observe(found, F.array_join(F.collect_set("commit_range"), ",").alias("ranges")).write.partitionBy("commit_range").parquet(prepared)
    ranges = sorted(int(r) for r in found.get["ranges"].split(",") if r)
    staged = spark.read.schema(ranged.schema).parquet(prepared)
    schema = T.StructType([staged.schema[n] for n in out_names] + list(RESULT_FIELDS))
    run = f"{journal.feed}:{journal.run_seq}:{journal.path}" if journal else uuid.uuid4().hex
    plan = _Plan(send, run, tuple(keys), batch_col, out_names, max_attempts, retry_delay, stop_on_failure, halve_by,
                 retry_later=max_parallel > 1 and retry_delay > 0 and not stop_on_failure and not halve_by)
    # Ship the task code with the job, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    path = journal.path if journal else ledger_path or new_output_path(spark, "ledger")
    if not journal:
        spark.createDataFrame([], schema).coalesce(1).write.mode("errorifexists").parquet(path)

    def written() -> DataFrame:
        if not journal:
            return spark.read.schema(schema).parquet(path)
        results = _run_results(spark, journal)
        return staged.select(*out_names).join(results, staged[journal.key].cast("long") == results["__key"]).drop("__key")

    waiting: dict[int, tuple[int, float]] = {}  # batches to send again: calls made, and when the next is due
    for fresh in ranges:
        last = fresh == ranges[-1]
        now = time.monotonic()
        again = {b: (calls, max(0.0, due - now)) for b, (calls, due) in waiting.items() if due <= now or last}
        part = staged.where(_one_of("commit_range", {fresh, *(b // step for b in again)})).where(
            _one_of("commit_range", {fresh}) | _one_of(batch_col, again))
        dealt = part.repartitionById(max_parallel, F.pmod(F.col(batch_col), F.lit(max_parallel)).cast("int"))
        seen = Observation()
        sent = (dealt.sortWithinPartitions(batch_col, *order)
                .mapInArrow(_sender(replace(plan, settle=last, earlier=again)), T.StructType([*schema, T.StructField(SEND_AGAIN, T.BooleanType())]))
                .observe(seen, F.min(F.when(F.col("call_failed"), F.col(batch_col))).alias("failed"),
                         F.array_join(F.collect_set(F.when(F.col(SEND_AGAIN), F.concat_ws(":", batch_col, "attempts"))), ",").alias("again"))
                .where(~F.col(SEND_AGAIN)).drop(SEND_AGAIN))
        if journal:
            sent = to_stored_ledger(sent, journal.feed, journal.run_seq, journal.key, batch_col)
        sent.write.mode("append").parquet(path)
        failed = seen.get["failed"] if stop_on_failure else None
        if failed is not None:
            raise DeliveryFailed(f"batch {failed} failed; the run stopped after writing the ledger to {path}", written(), path)
        if plan.retry_later:
            due = time.monotonic() + retry_delay
            waiting = {b: w for b, w in waiting.items() if b not in again}
            waiting |= {int(b): (int(calls), due) for b, calls in (x.split(":") for x in seen.get["again"].split(",") if x)}
    return written()


def _run_results(spark: SparkSession, journal: Journal) -> DataFrame:
    """The results that a run has in the stored ledger, by ``__key``; none if it has sent nothing."""
    columns = ["attempts", "status", "error", "logged_at"]
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in RESULT_FIELDS if f.name in columns]
    try:
        stored = spark.read.schema(", ".join(["feed string", "run_seq int", "line_no long", *fields])).parquet(journal.path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], ", ".join(["feed string", "run_seq int", "line_no long", *fields]))
    own = stored.where((F.col("feed") == journal.feed) & (F.col("run_seq") == journal.run_seq))
    return own.select(F.col("line_no").alias("__key"), *columns)


def to_stored_ledger(ledger: DataFrame, feed: str, run_seq: int, key: str = "line_no", batch_col: str = "batch_id") -> DataFrame:
    """A delivery ledger in the stored ledger's layout (feed, run_seq, line_no, batch_no, ...)."""
    return ledger.select(F.lit(feed).alias("feed"), F.lit(run_seq).cast("int").alias("run_seq"),
                         F.col(key).cast("long").alias("line_no"), F.col(batch_col).cast("long").alias("batch_no"),
                         "attempts", "status", "error", "logged_at")


def next_run_seq(stored: DataFrame, feed: str) -> int:
    """1 + the largest stored run of ``feed`` (1 when it has none)."""
    row = stored.where(F.col("feed") == feed).agg(F.max("run_seq")).collect()[0][0]
    return 1 if row is None else int(row) + 1


def union_results(*ledgers: DataFrame) -> DataFrame:
    """Concatenate ledgers of several batches, runs or feeds by column name, keeping every row."""
    if not ledgers:
        raise ValueError("no ledgers to combine")
    out = ledgers[0]
    for other in ledgers[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def batch_records(records: pa.Table, column: str = "record", null_as=None) -> list[dict]:
    """The records of one batch as header-keyed dicts, in send order, for a target client.

    A null cell is sent as ``null_as`` (``False`` for targets that read a missing
    value as false). Runs inside the sending task, on one batch at a time.
    """
    out = []
    for entries in records.column(column).to_pylist():
        items = entries.items() if isinstance(entries, dict) else entries
        out.append({k: (null_as if v is None else v) for k, v in items})
    return out
