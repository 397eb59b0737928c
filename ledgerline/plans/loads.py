"""Loading feeds into the target system: position, clean, batch, deliver, ledger and status.

Every loader is the same pipeline with different settings (a ``FeedSpec``):

    rows -> positions -> records (cleaned cells) -> batch ids -> deliver -> ledger -> statuses

The caller supplies ``send(batch_id, attempt, records)``, which talks to the
target (opening a fresh connection per call); nothing here knows its protocol.
Loads that stop on failure raise ``DeliveryFailed`` after the ledger is written,
unless ``raise_on_failure=False``, in which case the failure is logged and the
ledger is returned.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.status import is_ok, status_text
from ledgerline.functions.text import (
    id_key,
    missing_to_empty,
    strip_control_chars,
    to_text,
    trim_or_missing,
    trim_unicode,
)
from ledgerline.operators.batching import batch_by_group, batch_by_rows
from ledgerline.operators.conform import is_individual
from ledgerline.operators.delivery import DeliveryFailed, Journal, Send, deliver, next_run_seq, to_stored_ledger, union_results
from ledgerline.operators.positions import rank_by, with_positions
from ledgerline.plans.common import staged, table
from ledgerline.plans.export import classified, export_order, live, property_core, with_type_name
from ledgerline.plans.feeds import proposal_key, send_order
from ledgerline.plans.ledger import attach_status, pending, quarantine
from ledgerline.plans.source_audits import validate_source_keys
from ledgerline.session import new_output_path
from ledgerline.sources.feeds import CORRUPT_COLUMN, read_feed, read_feed_verbatim, read_header, write_feed

log = logging.getLogger("ledgerline.loads")

Cell = Callable[[Column], Column]


def cells_missing_to_empty(c: Column) -> Column:
    return missing_to_empty(c)


def cells_strip_then_empty(c: Column) -> Column:
    """Control characters removed, then a missing cell becomes ''."""
    return missing_to_empty(strip_control_chars(c))


def cells_text_strip_empty(c: Column) -> Column:
    """Typed values as text, control characters removed, null as ''."""
    return to_text(strip_control_chars(c.cast("string")))


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is sent: target method, batch size, start row, calls in flight, attempts and failure mode."""

    feed: str
    model: str
    method: str
    batch_size: int = 100
    start: int = 0
    max_parallel: int = 1
    max_attempts: int = 1
    retry_delay: float = 3.0
    stop_on_failure: bool = True
    cell: Cell = cells_missing_to_empty
    exclude: tuple = ("line_no", "import_status")
    groups: bool = False
    extra: dict = field(default_factory=dict)


# The loaders' settings: target model and method, rows (or groups) per call, restart row,
# calls in flight, attempts, and whether a failure stops the run or is recorded per row.
FEEDS: dict[str, FeedSpec] = {
    "companies": FeedSpec("crm_client", "res.partner", "import_bulk_companies", 100, 4550, 1, 1,
                          stop_on_failure=False),
    "addresses": FeedSpec("crm_address", "res.partner", "import_bulk_addresses", 1000, 0, 1, 1,
                          stop_on_failure=False, cell=cells_strip_then_empty),
    "individuals": FeedSpec("crm_client", "res.partner", "import_bulk_individuals", 100, 0, 5, 1,
                            cell=cells_strip_then_empty),
    "properties": FeedSpec("crm_client", "site.site", "import_bulk_site_properties", 100, 2000, 5, 3,
                           stop_on_failure=False, cell=cells_text_strip_empty),
    "site_surveys": FeedSpec("site_survey", "site.survey", "import_bulk_site_surveys", 100, 0, 1, 1,
                             cell=cells_strip_then_empty),
    "lead_clients": FeedSpec("lead_client", "crm.lead", "import_bulk_leads_client", 100, 10, 5, 1),
    "lead_persons": FeedSpec("lead_person", "crm.lead", "import_bulk_leads_person", 100, 0, 1, 1),
    "lead_services": FeedSpec("lead_service", "crm.lead", "import_bulk_leads_services_interested", 100, 0, 1, 1,
                              cell=trim_or_missing),
    "lead_history": FeedSpec("lead_note", "custom.notes", "import_bulk_notes_leads", 100, 10900, 1, 1),
    "opportunities": FeedSpec("sale_order", "crm.lead", "import_bulk_opportunity", 100, 0, 1, 1),
    "sale_orders": FeedSpec("sale_order", "sale.order", "import_bulk_sale_orders", 100, 0, 5, 3,
                            stop_on_failure=False),
    "order_lines": FeedSpec("proposal_line", "sale.order", "import_proposal_catalog_items", 100, 0, 7, 3,
                            stop_on_failure=False, cell=trim_unicode, exclude=("line_no",), groups=True),
    "lead_clients_whole_file": FeedSpec("lead_client", "crm.lead", "import_bulk_leads_client", 0, 0, 1, 1,
                                        stop_on_failure=False),
}


def records(df: DataFrame, columns: Sequence[str], cell: Cell, name: str = "record") -> DataFrame:
    """Add the header-keyed record sent for each row: column name to cleaned text."""
    return df.withColumn(name, F.create_map(*[x for c in columns for x in (F.lit(c), cell(F.col(c)))]))


def send_rows(rows: DataFrame, send: Send, spec: FeedSpec, *, keys=("line_no",), order=("line_no",), keep=(),
              ledger_path: str | None = None, raise_on_failure: bool = True, **overrides) -> DataFrame:
    """Deliver rows that already carry ``batch_id`` and ``record``, with the spec's settings."""
    settings = dict(max_parallel=spec.max_parallel, max_attempts=spec.max_attempts,
                    retry_delay=spec.retry_delay if spec.max_attempts > 1 else 0.0,
                    stop_on_failure=spec.stop_on_failure)
    settings.update(overrides)
    try:
        return deliver(rows, send, keys=keys, order=order, keep=keep, ledger_path=ledger_path, **settings)
    except DeliveryFailed as failure:
        if raise_on_failure:
            raise
        log.error("load of %s failed: %s", spec.feed, failure)
        return failure.ledger


def load_feed(df: DataFrame, spec: FeedSpec, send: Send, *, ledger_path: str | None = None,
              raise_on_failure: bool = True, **overrides) -> DataFrame:
    """The flat-feed loader: rows in line_no order, batches of ``batch_size`` from row ``start``."""
    cols = [c for c in df.columns if c not in spec.exclude]
    rows = batch_by_rows(rank_by(df), spec.batch_size, spec.start)
    rows = records(rows, cols, spec.cell)
    return send_rows(rows, send, spec, keep=("row_pos",), ledger_path=ledger_path,
                     raise_on_failure=raise_on_failure, **overrides)


# ---------------------------------------------------------------- one function per loader


def deliver_batches(spark: SparkSession, root: str, send: Send, raise_on_failure: bool = True) -> DataFrame:
    """The services-interested feed in batches of 100, one call at a time, stopping at the first failure."""
    spec = FEEDS["lead_services"]
    ledger = load_feed(table(spark, root, spec.feed), replace(spec, cell=cells_missing_to_empty), send,
                       raise_on_failure=raise_on_failure)
    return ledger.select("line_no", "batch_id", "attempts", "status", "error")


def sale_order_ledger(spark: SparkSession, root: str, send: Send, **overrides) -> DataFrame:
    """The full ledger of a sale order load (with records and recording times)."""
    return load_feed(table(spark, root, "sale_order"), FEEDS["sale_orders"], send, **overrides)


def load_sale_orders(spark: SparkSession, root: str, send: Send, **overrides) -> DataFrame:
    """Quotes and sales orders in batches of 100, five calls in flight, up to three attempts per batch."""
    ledger = sale_order_ledger(spark, root, send, **overrides)
    return ledger.select("line_no", "batch_id", "record", "attempts", "status", "error")


def deliver_with_retry(spark: SparkSession, root: str, send: Send, **overrides) -> DataFrame:
    """The sale order feed sent with retries; the ledger without records."""
    return load_sale_orders(spark, root, send, **overrides).drop("record")


ADDRESS_FIELDS = ("address_id", "address1", "address2", "city", "state", "zip", "country")


def load_addresses(spark: SparkSession, root: str, send: Send) -> DataFrame:
    """Addresses by address_id in batches of 1000, control characters removed, errors recorded per row."""
    spec = FEEDS["addresses"]
    rows = with_positions(table(spark, root, "crm_address").select(*ADDRESS_FIELDS), [F.col("address_id").asc()])
    rows = records(batch_by_rows(rows, spec.batch_size, spec.start), ADDRESS_FIELDS, spec.cell)
    ledger = send_rows(rows, send, spec, keys=("address_id",), order=("row_pos",))
    return ledger.select("address_id", "batch_id", "record", "attempts", "status", "error")


def deliver_capture_errors(spark: SparkSession, root: str, send: Send) -> DataFrame:
    """The address feed sent one attempt per batch of 1000, a failed batch's error on each of its rows."""
    return load_addresses(spark, root, send).drop("record")


COMPANY_FIELDS = ("client_id", "client_name", "legal_name", "phone", "phone2", "fax", "website")


def companies(spark: SparkSession, root: str) -> DataFrame:
    clients = table(spark, root, "crm_client")
    type_code = table(spark, root, "type_code")
    rows = classified(live(with_type_name(clients, type_code), type_code), type_code)
    return rows.where(F.col("class") == "Company").select(*COMPANY_FIELDS)


def load_companies(spark: SparkSession, root: str, send: Send, out_path: str | None = None,
                   size: int = FEEDS["companies"].batch_size, start: int = FEEDS["companies"].start) -> DataFrame:
    """Live companies by client_id from row ``start`` in batches of ``size``; each row's status written as a CSV."""
    spec = replace(FEEDS["companies"], batch_size=size, start=start)
    rows = with_positions(companies(spark, root), [F.col("client_id").asc()])
    batched = rows.withColumn("batch_id", F.when(F.col("row_pos") >= spec.start, F.floor(
        (F.col("row_pos") - spec.start) / spec.batch_size).cast("long")))
    batched = records(batched, COMPANY_FIELDS, spec.cell)
    ledger = send_rows(batched, send, spec, keys=("client_id",), order=("row_pos",))
    status = ledger.select("client_id", status_text("status", "error").alias("__s"))
    out = batched.drop("record").join(status, "client_id", "left").withColumn(
        "import_status", F.coalesce("__s", F.lit(""))).drop("__s")
    target = out_path or new_output_path(spark, "companies_status_csv")
    write_feed(out.select(*[F.col(c).cast("string") for c in out.columns]), target)
    return out.select("client_id", "row_pos", "batch_id", "import_status")


def load_individuals(spark: SparkSession, root: str, send: Send, raise_on_failure: bool = True) -> DataFrame:
    """Individual clients by client_id in batches of 100, five calls in flight, failing the run on an error."""
    spec = FEEDS["individuals"]
    clients = with_type_name(table(spark, root, "crm_client").select(*COMPANY_FIELDS, "type_property_id"),
                             table(spark, root, "type_code"))
    rows = clients.where(is_individual(F.col("type_property_name"))).select(*COMPANY_FIELDS)
    rows = with_positions(rows, [F.col("client_id").asc()])
    rows = records(batch_by_rows(rows, spec.batch_size), COMPANY_FIELDS, spec.cell)
    ledger = send_rows(rows, send, spec, keys=("client_id",), order=("row_pos",), raise_on_failure=raise_on_failure)
    return ledger.select("client_id", "batch_id", "record", "attempts", "status", "error")


def load_lead_clients(spark: SparkSession, root: str, send: Send, raise_on_failure: bool = True) -> DataFrame:
    """Lead clients from row 10 in batches of 100, five calls in flight; the old import status is never sent."""
    ledger = load_feed(table(spark, root, "lead_client"), FEEDS["lead_clients"], send,
                       raise_on_failure=raise_on_failure)
    return ledger.select("line_no", "batch_id", "record", "attempts", "status", "error")


def load_lead_clients_whole_file(spark: SparkSession, root: str, send: Send, out_path: str | None = None) -> DataFrame:
    """The whole lead client feed in one call; any error on every row; new statuses written as a CSV."""
    spec = FEEDS["lead_clients_whole_file"]
    feed = table(spark, root, "lead_client")
    cols = [c for c in feed.columns if c not in spec.exclude]
    rows = records(feed.withColumn("batch_id", F.lit(0).cast("long")), cols, spec.cell)
    ledger = send_rows(rows, send, spec)
    status = ledger.select("line_no", status_text("status", "error").alias("__s"))
    out = feed.join(status, "line_no", "left").withColumn("import_status", F.coalesce("__s", F.lit(""))).drop("__s")
    write_feed(out.select(*[F.col(c).cast("string") for c in feed.columns]), out_path or new_output_path(spark, "lead_client_status_csv"))
    return out.select("line_no", "import_status")


def load_lead_persons(spark: SparkSession, root: str, send: Send, raise_on_failure: bool = True) -> DataFrame:
    """Lead persons one call at a time in batches of 100, by contact relationship with missing values last."""
    spec = FEEDS["lead_persons"]
    feed = table(spark, root, "lead_person")
    cols = [c for c in feed.columns if c != "line_no"]
    rows = records(send_order(feed), cols, spec.cell)
    ledger = send_rows(rows, send, spec, keep=("send_pos",), order=("send_pos",), raise_on_failure=raise_on_failure)
    return ledger.select("send_pos", "line_no", "batch_id", "record", "attempts", "status", "error")


def load_lead_services(spark: SparkSession, root: str, send: Send, raise_on_failure: bool = True) -> DataFrame:
    """Services-interested rows in batches of 100; cells trimmed, missing cells sent as false (null)."""
    ledger = load_feed(table(spark, root, "lead_service"), FEEDS["lead_services"], send,
                       raise_on_failure=raise_on_failure)
    return ledger.select("line_no", "batch_id", "record", "attempts", "status", "error")


def load_site_surveys(spark: SparkSession, root: str, send: Send, raise_on_failure: bool = True) -> DataFrame:
    """Site surveys in batches of 100, one call at a time, control characters removed."""
    ledger = load_feed(table(spark, root, "site_survey"), FEEDS["site_surveys"], send,
                       raise_on_failure=raise_on_failure)
    return ledger.select("line_no", "batch_id", "record", "attempts", "status", "error")


def load_lead_history(spark: SparkSession, root: str, send: Send, out_path: str | None = None,
                      raise_on_failure: bool = True, size: int = FEEDS["lead_history"].batch_size,
                      start: int = FEEDS["lead_history"].start) -> DataFrame:
    """Lead history from row ``start`` in batches of ``size``, one call at a time; statuses written beside every row."""
    spec = replace(FEEDS["lead_history"], batch_size=size, start=start)
    feed = table(spark, root, "lead_note")
    failure = None
    try:
        ledger = load_feed(feed, spec, send)
    except DeliveryFailed as exc:
        failure, ledger = exc, exc.ledger
    sent = ledger.select("line_no", "batch_id", "attempts", status_text("status", "error").alias("__s"))
    out = feed.join(sent, "line_no", "left").withColumn(
        "import_status", F.coalesce("__s", F.coalesce("import_status", F.lit("")))).drop("__s")
    write_feed(out.select(*[F.col(c).cast("string") for c in feed.columns]),
               out_path or new_output_path(spark, "lead_note_status_csv"))
    if failure is not None:
        if raise_on_failure:
            raise failure
        log.error("load of lead_note failed: %s", failure)
    return out.select("line_no", "batch_id", "attempts", "import_status")


def load_grouped_feed(df: DataFrame, spec: FeedSpec, send: Send, key: str, *, key_cell: Cell = trim_unicode,
                      ledger_path: str | None = None, raise_on_failure: bool = True, **overrides) -> DataFrame:
    """The grouped loader: ``spec.batch_size`` whole groups per call, in order of first appearance.

    Groups are rows sharing ``key_cell(key)`` (by default trimmed, null as ''),
    never split across calls; a call's rows go by group, then by line_no.
    Fails clearly when the key column is absent. Rows that a verbatim read marked
    as having too many cells are not sent; ``without_rejects`` keeps them in a table of their own.
    """
    if key not in df.columns:
        raise ValueError(f"group key column {key!r} is absent from the feed; columns are {df.columns}")
    if CORRUPT_COLUMN in df.columns:
        df = df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    cols = [c for c in df.columns if c not in spec.exclude]
    rows = batch_by_group(df.withColumn("__key", key_cell(F.col(key))), "__key", spec.batch_size, pos="line_no")
    rows = records(rows, cols, spec.cell)
    return send_rows(rows, send, spec, keep=("group_seq",), order=("group_seq", "line_no"), ledger_path=ledger_path,
                     raise_on_failure=raise_on_failure, **overrides)


def load_order_lines(spark: SparkSession, root: str, send: Send, key: str = "crm_proposal_id", **overrides) -> DataFrame:
    """Quote lines grouped by proposal: 100 whole proposals per call, seven calls in flight, three attempts."""
    ledger = load_grouped_feed(table(spark, root, "proposal_line"), FEEDS["order_lines"], send, key, **overrides)
    return ledger.select("line_no", "group_seq", "batch_id", "record", "attempts", "status", "error")


def load_properties(spark: SparkSession, root: str, send: Send, size: int = FEEDS["properties"].batch_size,
                    start: int = FEEDS["properties"].start, **overrides) -> DataFrame:
    """Live properties from the export, from position ``start`` in batches of ``size``, five calls in flight, with retry."""
    spec = replace(FEEDS["properties"], batch_size=size, start=start)
    with ThreadPoolExecutor(1) as beside:  # the keys are checked while the export is built; nothing is sent before both are done
        checked = beside.submit(inheritable_thread_target(spark)(validate_source_keys), spark, root)
        core = export_order(property_core(spark, root))
        checked.result()
    cols = [c for c in core.columns if c != "export_pos"]
    rows = records(batch_by_rows(core, spec.batch_size, spec.start, pos="export_pos"), cols, spec.cell)
    ledger = send_rows(rows, send, spec, keys=("client_id",), keep=("export_pos",), order=("export_pos",), **overrides)
    return ledger.select("client_id", "export_pos", "batch_id", "record", "attempts", "status", "error")


def load_opportunities(spark: SparkSession, root: str, send: Send, out_path: str | None = None,
                       raise_on_failure: bool = True) -> DataFrame:
    """Quotes as opportunities in the target's lead model, batches of 100; a status written beside each row.

    Rows without a result (after a stopped run) get an empty status.
    """
    spec = FEEDS["opportunities"]
    feed = table(spark, root, spec.feed)
    failure = None
    try:
        ledger = load_feed(feed, spec, send)
    except DeliveryFailed as exc:
        failure, ledger = exc, exc.ledger
    status = ledger.select("line_no", "batch_id", status_text("status", "error").alias("__s"))
    out = feed.join(status, "line_no", "left").withColumn("import_status", F.coalesce("__s", F.lit(""))).drop("__s")
    write_feed(out.select(*[F.col(c).cast("string") for c in [*feed.columns, "import_status"]]),
               out_path or new_output_path(spark, "opportunity_status_csv"))
    if failure is not None:
        if raise_on_failure:
            raise failure
        log.error("load of opportunities failed: %s", failure)
    return out.select("line_no", "batch_id", "import_status")


def stored_results(spark: SparkSession, root: str, ledger_path: str | None) -> DataFrame:
    """The ``load_result`` table with the runs appended to ``ledger_path`` so far, if any."""
    stored = table(spark, root, "load_result")
    if ledger_path:
        try:
            return stored.unionByName(spark.read.parquet(ledger_path))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return stored


def resume_lead_history(spark: SparkSession, root: str, send: Send, ledger_path: str | None = None,
                        raise_on_failure: bool = True) -> DataFrame:
    """Restart the lead history load: send only rows without a successful result, as a new appended run.

    Results count as earlier ones whether they are in the ``load_result`` table or in runs appended to ``ledger_path`` before.
    """
    ledger = resume_feed(spark, table(spark, root, "lead_note"), FEEDS["lead_history"], send,
                         stored_results(spark, root, ledger_path), ledger_path or new_output_path(spark, "load_result"),
                         raise_on_failure=raise_on_failure)
    return ledger.select("run_seq", "line_no", "batch_id", "record", "attempts", "status", "error")


def migrate_leads(spark: SparkSession, root: str, send: Send, ledger_path: str | None = None, **overrides) -> DataFrame:
    """Load all lead feeds in one run: lead clients, then the contact persons, services and notes of those that the target accepted.

    Each feed is finished before the next begins, and its results join the ledger at ``ledger_path`` as they are sent. Returns one row per feed row
    with its ``outcome``: 'created', 'failed', 'held' if its lead was not accepted, or 'orphan' if its lead is not in the lead client feed.
    """
    path = ledger_path or new_output_path(spark, "load_result")
    stored = stored_results(spark, root, path)

    def sent(spec: FeedSpec, rows: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
        settings = dict(order=(order,), max_attempts=1, stop_on_failure=False) | overrides
        ledger = send_rows(records(rows, [c for c in columns if c not in spec.exclude], spec.cell), send, spec,
                           journal=Journal(path, spec.feed, next_run_seq(stored, spec.feed)), **settings)
        return staged(ledger.select("line_no", "batch_id", "record", is_ok("status").alias("created")), f"{spec.feed}_results")

    def outcomes(feed: str, rows: DataFrame, results: DataFrame, unsent: Column) -> DataFrame:
        outcome = F.when(F.col("created"), "created").when(~F.col("created"), "failed").otherwise(unsent)
        return rows.join(results, "line_no", "left").select(F.lit(feed).alias("feed"), "line_no", outcome.alias("outcome"), "batch_id", "record")

    spec = FEEDS["lead_clients"]
    clients = table(spark, root, spec.feed)
    results = sent(spec, batch_by_rows(rank_by(clients), spec.batch_size), clients.columns, "row_pos")
    accepted = clients.select("line_no", id_key("crm_client_id").alias("__lead")).where("__lead <> ''").join(
        results, "line_no").groupBy("__lead").agg(F.max("created").alias("__accepted"))
    accepted = staged(accepted, "accepted_leads")
    out = outcomes(spec.feed, clients.select("line_no"), results, F.lit(None))
    for loader in ("lead_persons", "lead_services", "lead_history"):
        spec = FEEDS[loader]
        feed = table(spark, root, spec.feed)
        rows = staged(feed.withColumn("__lead", id_key("crm_lead_id")).join(accepted, "__lead", "left").drop("__lead"), spec.feed)
        due = rows.where("__accepted").drop("__accepted")
        order = "send_pos" if loader == "lead_persons" else "row_pos"
        batched = send_order(due) if loader == "lead_persons" else batch_by_rows(rank_by(due), spec.batch_size)
        results = sent(spec, batched, feed.columns, order)
        out = out.unionByName(outcomes(spec.feed, rows.select("line_no", "__accepted"), results,
                                       F.when(F.col("__accepted").isNull(), "orphan").otherwise("held")))
    return out


def resend_failed_rows(spark: SparkSession, root: str, send: Send, ledger_path: str | None = None, **overrides) -> DataFrame:
    """Send the rows whose latest result is a failure again, in halves where a batch fails, until only rows that the target rejects stay failed.

    Order lines go by whole proposals, and all other feeds by rows. The results join the ledger at ``ledger_path`` as a new run of each feed, so
    calling this again with that ledger sends only what is still failed. ``calls`` is the number of calls that carried a row.
    """
    path = ledger_path or new_output_path(spark, "load_result")
    stored = stored_results(spark, root, path)
    failed = staged(quarantine(stored).select("feed", "line_no"), "failed_rows")
    parts = []
    for loader in ("lead_clients", "lead_persons", "lead_services", "lead_history", "sale_orders", "order_lines"):
        spec = FEEDS[loader]
        feed = table(spark, root, spec.feed)
        rows = staged(feed.join(failed.where(F.col("feed") == spec.feed).select("line_no"), "line_no", "left_semi"), spec.feed)
        if spec.groups:
            unit = "group_seq"
            batched = batch_by_group(rows.withColumn("__key", proposal_key("crm_proposal_id")), "__key", spec.batch_size, pos="line_no")
        else:
            unit = "row_pos"
            batched = batch_by_rows(rank_by(rows), spec.batch_size)
        settings = dict(max_attempts=1, stop_on_failure=False) | overrides
        ledger = send_rows(records(batched, [c for c in feed.columns if c not in spec.exclude], spec.cell), send, spec,
                           order=(unit, "line_no"), halve_by=unit, journal=Journal(path, spec.feed, next_run_seq(stored, spec.feed)), **settings)
        parts.append(ledger.select(F.lit(spec.feed).alias("feed"), "line_no", F.col("attempts").alias("calls"), "status", "error"))
    return union_results(*parts)


def union_ledgers(spark: SparkSession, root: str, send: Send) -> DataFrame:
    """The stored ledger with a new sale-order run appended, every row kept."""
    stored = table(spark, root, "load_result")
    with ThreadPoolExecutor(1) as beside:  # the run's number is found while the orders are sent
        run_seq = beside.submit(inheritable_thread_target(spark)(next_run_seq), stored, "sale_order")
        ledger = sale_order_ledger(spark, root, send)
    return stored.unionByName(to_stored_ledger(ledger, "sale_order", run_seq.result()))


# ---------------------------------------------------------------- sizing loads before they run


def _plan_row(loader: str, spec: FeedSpec, counts: DataFrame, n_rows: Column, max_rows: Column | None = None,
              n_batches: Column | None = None) -> DataFrame:
    """One plan row from a one-row aggregate of counts and the loader's settings."""
    to_send = F.greatest(n_rows - F.lit(spec.start), F.lit(0))
    if spec.batch_size > 0:
        batches = n_batches if n_batches is not None else F.ceil(to_send / F.lit(spec.batch_size))
        largest = max_rows if max_rows is not None else F.least(to_send, F.lit(spec.batch_size))
    else:
        batches = F.when(to_send > 0, 1).otherwise(0)
        largest = to_send
    return counts.select(
        F.lit(loader).alias("loader"), F.lit(spec.feed).alias("feed"), n_rows.cast("long").alias("n_rows"),
        to_send.cast("long").alias("n_to_send"), batches.cast("long").alias("n_batches"),
        largest.cast("long").alias("max_batch_rows"), F.lit(spec.max_parallel).alias("max_parallel"),
        F.lit(spec.max_attempts).alias("max_attempts"),
        F.ceil(batches / F.lit(spec.max_parallel)).cast("long").alias("call_waves"))


def load_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every loader sized before it runs: rows, rows to send, batches, largest batch, calls in flight, call waves.

    Each part is a one-row, map-side combined aggregate; order lines are sized
    from the per-proposal counts in first-seen order (whole proposals per batch).
    """
    from functools import reduce

    from ledgerline.operators.batching import keys_first_seen

    parts = []
    for loader in ("lead_clients", "lead_persons", "lead_services", "lead_history", "opportunities", "sale_orders",
                   "addresses", "lead_clients_whole_file"):
        spec = FEEDS[loader]
        counts = table(spark, root, spec.feed).agg(F.count(F.lit(1)).alias("n"))
        parts.append(_plan_row(loader, spec, counts, F.col("n")))
    parts.append(_plan_row("companies", FEEDS["companies"], companies(spark, root).agg(F.count(F.lit(1)).alias("n")),
                           F.col("n")))
    clients = with_type_name(table(spark, root, "crm_client").select("type_property_id"), table(spark, root, "type_code"))
    individuals = clients.agg(F.count(F.when(is_individual(F.col("type_property_name")), 1)).alias("n"))
    parts.append(_plan_row("individuals", FEEDS["individuals"], individuals, F.col("n")))
    parts.append(_plan_row("properties", FEEDS["properties"], property_core(spark, root).agg(F.count(F.lit(1)).alias("n")),
                           F.col("n")))
    spec = FEEDS["order_lines"]
    lines = table(spark, root, spec.feed).select("line_no", proposal_key("crm_proposal_id").alias("__key"))
    groups = keys_first_seen(lines, "__key", "line_no").withColumn(
        "__batch", F.floor(F.col("group_seq") / spec.batch_size))
    per_batch = groups.groupBy("__batch").agg(F.sum("n_lines").alias("rows"))
    sized = per_batch.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("b"), F.max("rows").alias("m"))
    parts.append(_plan_row("order_lines", replace(spec, start=0), sized, F.coalesce(F.col("n"), F.lit(0)),
                           F.coalesce(F.col("m"), F.lit(0)), F.col("b")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- whole workflows over CSV files


def load_csv_feed(spark: SparkSession, path: str, spec: FeedSpec, send: Send, out_path: str,
                  ledger_path: str | None = None, multiline: bool = True, raise_on_failure: bool = True,
                  order: Sequence[Column] | None = None, keep_statuses: bool = False,
                  status_col: str = "Import Status") -> DataFrame:
    """Load a CSV export end to end and write it back with an import status beside every row.

    The file is read as text with missing-value words as null and rows
    numbered in file order; rows from ``spec.start`` are sent in batches; the
    written ledger gives each row its status; the rows and statuses are written
    as a headed CSV at ``out_path`` (a new path) in the order they were sent in. That is
    file order, or ``order`` if given, with ``line_no`` then numbering the sorted rows. Rows
    not sent get '', or with ``keep_statuses`` the status they had. Returns the ledger.
    The status column is never sent.
    """
    feed = read_feed(spark, path, multiline=multiline, line_numbers=True)
    if order:
        feed = with_positions(feed, [*order, F.col("line_no")]).drop("line_no").withColumnRenamed("row_pos", "line_no")
    spec = replace(spec, exclude=(*spec.exclude, status_col))
    failure = None
    try:
        ledger = load_feed(feed, spec, send, ledger_path=ledger_path)
    except DeliveryFailed as exc:
        failure, ledger = exc, exc.ledger
    results = to_stored_ledger(ledger, spec.feed, 1)
    out = attach_status(feed, results, spec.feed, keep_previous=keep_statuses, status_col=status_col)
    write_feed(out.orderBy("line_no").drop("line_no"), out_path)
    if failure is not None:
        if raise_on_failure:
            raise failure
        log.error("load of %s failed: %s", path, failure)
    return ledger


TOO_MANY_CELLS = "too many cells"


def without_rejects(spark: SparkSession, feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split a verbatim feed into the rows to load and the rejected ones, which are written to a table at ``path``.

    The table has each rejected row's place in the file (``line_no``), the reason (``error``) and its ``text``, to be mended and loaded later.
    """
    rejects = feed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        "line_no", F.lit(TOO_MANY_CELLS).alias("error"), F.col(CORRUPT_COLUMN).alias("text"))
    rejects.write.mode("errorifexists").parquet(path)
    rejects = spark.read.schema(rejects.schema).parquet(path)
    n = rejects.count()
    if n:
        log.warning("%d rows are rejected and kept in %s", n, path)
    return feed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN), rejects


def load_order_lines_csv(spark: SparkSession, path: str, send: Send, rejects_path: str | None = None,
                         key: str = "crm_proposal_id", **overrides) -> DataFrame:
    """Load the order lines of a CSV file as ``load_order_lines`` does, and return one row for each row of the file.

    ``row_pos`` is a row's place in the file. Rows with more cells than the header go to a table of rejected rows and
    come back with an error only.
    """
    staged = new_output_path(spark, "order_lines")  # parsed once, read for groups and for records
    read_feed_verbatim(spark, path, line_numbers=True).write.parquet(staged)
    feed, rejects = without_rejects(spark, spark.read.parquet(staged), rejects_path or new_output_path(spark, "rejected_order_lines"))
    ledger = load_grouped_feed(feed, FEEDS["order_lines"], send, key, **overrides)
    sent = ledger.select(F.col("line_no").alias("row_pos"), "group_seq", "batch_id", "record", "attempts", "status", "error")
    return sent.unionByName(rejects.select(F.col("line_no").alias("row_pos"), "error"), allowMissingColumns=True)


def reload_csv_feed(spark: SparkSession, path: str, spec: FeedSpec, send: Send, out_path: str, order: Sequence[Column] = (),
                    status_col: str = "Import Status", raise_on_failure: bool = True, **overrides) -> DataFrame:
    """Load a CSV file that an earlier load wrote with statuses: the file itself tells which rows are still to be sent.

    Those are the rows whose status is empty or an error. They are sent in ``order``, and all rows are written in that order as
    a headed CSV at ``out_path``, with new statuses for the rows sent and the old ones for the rest. So loading the
    written file again sends only what failed. A column ``line_no`` of the file numbers its rows; without one their places do.

    Returns ``line_no, send_pos, batch_id, record, import_status`` for every row, with no batch and record for rows not sent.
    """
    header = read_header(spark, path)
    if status_col not in header:
        raise ValueError(f"status column {status_col!r} is absent from the file; columns are {header}")
    feed = read_feed(spark, path, keep_tokens={status_col: ()}, line_numbers="line_no" not in header)
    feed = feed.withColumn("line_no", F.col("line_no").cast("long"))
    rows = with_positions(feed, [*order, F.col("line_no")], "send_pos")
    old = F.coalesce(F.col(f"`{status_col}`"), F.lit(""))
    due = rank_by(rows.where((old == "") | old.startswith("Error:")), "send_pos")
    cols = [c for c in feed.columns if c not in (*spec.exclude, status_col)]
    failure = None
    try:
        ledger = send_rows(records(batch_by_rows(due, spec.batch_size), cols, spec.cell), send, spec, order=("send_pos",), **overrides)
    except DeliveryFailed as exc:
        failure, ledger = exc, exc.ledger
    results = ledger.select("line_no", "batch_id", "record", status_text("status", "error").alias("__new"))
    out = rows.join(results, "line_no", "left").withColumn(status_col, F.coalesce("__new", old))
    written = [c for c in feed.columns if c != "line_no" or c in header]
    write_feed(out.orderBy("send_pos").select(*[F.col(f"`{c}`").cast("string") for c in written]), out_path)
    if failure is not None:
        if raise_on_failure:
            raise failure
        log.error("load of %s failed: %s", path, failure)
    return out.select("line_no", "send_pos", "batch_id", "record", F.col(f"`{status_col}`").alias("import_status"))


def reload_lead_persons_csv(spark: SparkSession, path: str, send: Send, out_path: str | None = None, **overrides) -> DataFrame:
    """Load a lead contact file again, by contact relationship with missing values last, one call at a time."""
    return reload_csv_feed(spark, path, FEEDS["lead_persons"], send, out_path or new_output_path(spark, "lead_person_status_csv"),
                           [F.col("contact_relationship").asc_nulls_last()], **overrides)


def resume_feed(spark: SparkSession, feed: DataFrame, spec: FeedSpec, send: Send, stored_ledger: DataFrame,
                ledger_path: str, raise_on_failure: bool = True, **overrides) -> DataFrame:
    """Send only the rows of ``feed`` without a successful result in ``stored_ledger``, as a new run.

    Rows are matched to results by ``line_no``. The new run (1 + the feed's
    largest stored run) joins the ledger table at ``ledger_path`` range by range as it is sent;
    rows done in any earlier run, also one that was lost midway, are never resent. Pending rows are numbered
    again from 0 (``resume_pos``) and batched from there. ``overrides`` are those of ``deliver``.
    """
    run_seq = next_run_seq(stored_ledger, spec.feed)
    cols = [c for c in feed.columns if c not in spec.exclude]
    rows = rank_by(pending(feed, stored_ledger, spec.feed), "line_no", "resume_pos")
    rows = records(batch_by_rows(rows, spec.batch_size, 0, pos="resume_pos"), cols, spec.cell)
    ledger = send_rows(rows, send, spec, raise_on_failure=raise_on_failure,
                       journal=Journal(ledger_path, spec.feed, run_seq), **overrides)
    return ledger.withColumn("run_seq", F.lit(run_seq).cast("int"))
