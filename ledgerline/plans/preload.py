"""Jobs run before a load: merge successive exports, review and consolidate leads, check totals, and find rows that can attach."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.status import is_ok
from ledgerline.functions.text import MISSING_TOKENS, id_key, trim_ws
from ledgerline.operators.components import connected_components
from ledgerline.operators.conform import client_class, is_individual, live_client_condition
from ledgerline.plans.common import TOKENS_SQL, ok_sql, staged, table, trim_ws_sql, written
from ledgerline.plans.export import CLASS_CASE_SQL, CLIENT_TYPED_SQL, LIVE_SQL, NOT_INDIVIDUAL_SQL, with_type_name
from ledgerline.plans.feed_audits import id_key_sql
from ledgerline.session import new_output_path

# Columns of a lead export that describe the file, not the lead.
FILE_COLUMNS = ("line_no", "import_status")
# Each child feed with its parent's id column, the parent feed and that id in the parent feed.
CHILD_FEEDS = (
    ("lead_person", "crm_lead_id", "lead_client", "crm_client_id"),
    ("lead_service", "crm_lead_id", "lead_client", "crm_client_id"),
    ("lead_note", "crm_lead_id", "lead_client", "crm_client_id"),
    ("proposal_line", "crm_proposal_id", "sale_order", "crm_proposal_id"),
)


def text_or_empty(c: Column | str) -> Column:
    """A cell as stored, with null and the missing-value words as ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | c.isin(list(MISSING_TOKENS)), F.lit("")).otherwise(c)


def last_row_per_lead(export: DataFrame) -> DataFrame:
    """``crm_client_id`` (normalised) and ``cells``, the cells of the lead's last row. Rows without an id are left out."""
    cells = [text_or_empty(c).alias(c) for c in export.columns if c not in (*FILE_COLUMNS, "crm_client_id")]
    return export.select(id_key("crm_client_id").alias("crm_client_id"), F.struct("line_no", *cells).alias("cells")).where(
        F.col("crm_client_id") != "").groupBy("crm_client_id").agg(F.max("cells").alias("cells"))


def merge_exports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per lead with every column of either export, as loading ``earlier`` and then ``later`` leaves it.

    A column is null where no export carried it for that lead; an empty cell overwrites like any other.
    """
    old, new = last_row_per_lead(earlier), last_row_per_lead(later)
    both = old.withColumnRenamed("cells", "old").join(new.withColumnRenamed("cells", "new"), "crm_client_id", "full_outer")
    columns = [c for c in dict.fromkeys([*earlier.columns, *later.columns]) if c not in (*FILE_COLUMNS, "crm_client_id")]
    return both.select("crm_client_id", *[
        F.coalesce(*[F.col(f"{side}.{c}") for side, export in (("new", later), ("old", earlier)) if c in export.columns]).alias(c)
        for c in columns])


def merge_lead_exports(spark: SparkSession, root: str) -> DataFrame:
    """The current record of each lead after both lead exports."""
    return merge_exports(table(spark, root, "lead_client"), table(spark, root, "lead_client_later"))


def comparable(c: str) -> Column:
    """Text for comparing names and places: lower case, and one space for each run of other than letters, marks and numbers."""
    return F.trim(F.regexp_replace(F.lower(text_or_empty(c)), r"[^\p{L}\p{M}\p{N}]+", " "))


PLACE = ["company", "street", "city"]


def lead_places(leads: DataFrame) -> DataFrame:
    """The distinct company names and addresses of each lead id, where all parts are filled."""
    rows = leads.select(comparable("company_name").alias("company"), comparable("street").alias("street"),
                        comparable("city").alias("city"), id_key("crm_client_id").alias("lead_id"))
    filled = reduce(Column.__and__, [F.col(c) != "" for c in rows.columns])
    return rows.where(filled).distinct()


def merge_candidates(leads: DataFrame) -> DataFrame:
    """Each company name and address held by several lead ids, with those ids."""
    return lead_places(leads).groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("n_leads"), F.array_sort(F.collect_list("lead_id")).alias("lead_ids")).where("n_leads > 1")


def lead_merge_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Leads of both exports that share a company name and address under different ids."""
    columns = ["crm_client_id", "company_name", "street", "city"]
    return merge_candidates(table(spark, root, "lead_client").select(*columns).unionAll(
        table(spark, root, "lead_client_later").select(*columns)))


def lead_survivors(exports: Sequence[DataFrame]) -> DataFrame:
    """``lead_id, survivor_id`` for every lead id of the exports, which are given in the order they were made.

    Leads with the same company name and address are one lead, also through a chain of others. The id exported first survives.
    """
    leads = reduce(DataFrame.unionAll, [
        export.select(F.struct(F.lit(i).alias("export"), "line_no").alias("place"), "crm_client_id", "company_name", "street", "city")
        for i, export in enumerate(exports)])
    first = leads.select("place", id_key("crm_client_id").alias("lead_id")).where("lead_id <> ''").groupBy("lead_id").agg(
        F.min("place").alias("place"))
    places = lead_places(leads)
    # One link to a group's least id for each of its leads is enough, however many share an address.
    links = places.join(places.groupBy(*PLACE).agg(F.min("lead_id").alias("least")), PLACE).where("lead_id <> least")
    sets = connected_components(links.select(F.col("lead_id").alias("a"), F.col("least").alias("b")))
    placed = first.join(sets.withColumnRenamed("node", "lead_id"), "lead_id", "left").withColumn(
        "component", F.coalesce("component", "lead_id"))
    survivors = placed.groupBy("component").agg(F.min(F.struct("place", "lead_id"))["lead_id"].alias("survivor_id"))
    return placed.join(survivors, "component").select("lead_id", "survivor_id")


LEAD_CHILD_FEEDS = ("lead_person", "lead_service", "lead_note")


def consolidate_leads(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Merge leads entered under several ids, and move their contact persons, services and notes to the surviving id.

    The three feeds are written as ``<out_path>/<feed>.parquet`` (a new folder), with the survivor as ``crm_lead_id``. Rows whose lead is in no export
    stay as they are. Returns each surviving lead with all its ids and the number of rows it has in each feed.
    """
    out_path = out_path or new_output_path(spark, "consolidated_leads")
    survivors = staged(lead_survivors([table(spark, root, "lead_client"), table(spark, root, "lead_client_later")]), "lead_survivors")
    result = survivors.groupBy("survivor_id").agg(F.array_sort(F.collect_list("lead_id")).alias("lead_ids"))
    for feed, name in zip(LEAD_CHILD_FEEDS, ("n_persons", "n_services", "n_notes")):
        rows = table(spark, root, feed)
        moved = rows.join(survivors, id_key(rows["crm_lead_id"]) == survivors["lead_id"], "left").select(*[
            F.coalesce("survivor_id", "crm_lead_id").alias(c) if c == "crm_lead_id" else rows[c] for c in rows.columns])
        counts = written(moved, f"{out_path}/{feed}.parquet").groupBy(F.col("crm_lead_id").alias("survivor_id")).agg(
            F.count(F.lit(1)).alias(name))
        result = result.join(counts, "survivor_id", "left").fillna(0, [name])
    return result


_LEAD_COLUMNS_SQL = "crm_client_id, company_name, street, city"


def _comparable_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN {TOKENS_SQL} THEN '' "
            rf"ELSE trim(regexp_replace(lower({c}), '[^\p{{L}}\p{{M}}\p{{N}}]+', ' ', 'g'), ' ') END")


LEAD_MERGE_CANDIDATES_SQL = f"""WITH r AS (SELECT {_comparable_sql('company_name')} AS company, {_comparable_sql('street')} AS street,
  {_comparable_sql('city')} AS city, {id_key_sql('crm_client_id')} AS lead_id
  FROM (SELECT {_LEAD_COLUMNS_SQL} FROM lead_client UNION ALL SELECT {_LEAD_COLUMNS_SQL} FROM lead_client_later))
SELECT company, street, city, count(DISTINCT lead_id)::BIGINT AS n_leads, list_sort(list(DISTINCT lead_id)) AS lead_ids
FROM r WHERE company <> '' AND street <> '' AND city <> '' AND lead_id <> '' GROUP BY ALL HAVING count(DISTINCT lead_id) > 1"""


def _n_rows_sql(feed: str) -> str:
    return f"(SELECT count(*) FROM {feed} f WHERE list_contains(lead_ids, {id_key_sql('f.crm_lead_id')}))::BIGINT"


CONSOLIDATE_LEADS_SQL = f"""WITH RECURSIVE g AS ({LEAD_MERGE_CANDIDATES_SQL}),
i AS (SELECT {id_key_sql('crm_client_id')} AS id, min((e, line_no)) AS place FROM
  (SELECT 0 AS e, line_no, crm_client_id FROM lead_client UNION ALL SELECT 1, line_no, crm_client_id FROM lead_client_later)
  WHERE {trim_ws_sql('crm_client_id')} <> '' GROUP BY 1),
m AS (SELECT row_number() OVER () AS n, unnest(lead_ids) AS id FROM g),
link AS (SELECT DISTINCT a.id AS a, b.id AS b FROM m a JOIN m b USING (n)),
reached AS (SELECT id AS a, id AS b FROM i UNION SELECT reached.a, link.b FROM reached JOIN link ON link.a = reached.b),
s AS (SELECT DISTINCT arg_min(r.b, i.place) AS survivor_id, list_sort(list(r.b)) AS lead_ids FROM reached r JOIN i ON i.id = r.b GROUP BY r.a)
SELECT survivor_id, lead_ids, {_n_rows_sql('lead_person')} AS n_persons, {_n_rows_sql('lead_service')} AS n_services,
  {_n_rows_sql('lead_note')} AS n_notes FROM s"""


def amount(c: str, percent: bool = False) -> Column:
    """A number written as text, such as '$1,200.50', or with ``percent`` '5%'; null when it can't be read."""
    text = F.regexp_replace(F.regexp_replace(trim_ws(c), r"^\$", ""), ",", "")
    text = F.regexp_replace(text, r"%\z", "") if percent else text
    return F.when(text.rlike(r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double"))


def check_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's stated total beside the sum of its lines. Lines with an unreadable number are counted, not summed."""
    discount = F.when(F.coalesce(trim_ws("discount"), F.lit("")) == "", F.lit(0.0)).otherwise(amount("discount", percent=True))
    sums = lines.select(id_key("crm_proposal_id").alias("proposal"),
                        (amount("quantity") * amount("unit_price") * (1 - discount / 100)).alias("amount")).where(
        F.col("proposal") != "").groupBy("proposal").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("amount").isNull()).alias("n_unreadable"),
        F.sum("amount").alias("lines_total"))
    stated = orders.select("line_no", id_key("crm_proposal_id").alias("proposal"), amount("amount_total").alias("stated_total"))
    # Rounded, so that a difference of exactly half a cent never depends on the order of summing.
    close = F.round(F.abs(F.col("stated_total") - F.col("lines_total")), 6) < 0.005
    return stated.join(sums, "proposal", "left").drop("proposal").fillna(
        0, ["n_lines", "n_unreadable", "lines_total"]).withColumn(
        "agrees", F.coalesce(close & (F.col("n_unreadable") == 0), F.lit(False))).select(
        "line_no", "stated_total", "n_lines", "n_unreadable", "lines_total", "agrees")


def order_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Each quote's or order's stated total against its lines."""
    return check_totals(table(spark, root, "sale_order"), table(spark, root, "proposal_line"))


def child_row_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Child feed rows not loaded yet: 'ready' if a parent row is loaded, 'waiting' if none is, 'orphan' without a parent row."""
    done = table(spark, root, "load_result").where(is_ok("status")).select("feed", "line_no").distinct()
    parents = reduce(DataFrame.unionAll, [
        table(spark, root, feed).select(F.lit(feed).alias("feed"), "line_no", id_key(column).alias("parent_id"))
        for feed, column in dict.fromkeys((feed, column) for _, _, feed, column in CHILD_FEEDS)])
    loaded = parents.where(F.col("parent_id") != "").join(done.withColumn("done", F.lit(True)), ["feed", "line_no"], "left").groupBy(
        F.col("feed").alias("parent_feed"), "parent_id").agg(F.count("done").alias("n_done"))
    children = reduce(DataFrame.unionAll, [
        table(spark, root, feed).select(F.lit(feed).alias("feed"), "line_no", F.lit(parent).alias("parent_feed"),
                                        id_key(column).alias("parent_id"))
        for feed, column, parent, _ in CHILD_FEEDS])
    readiness = F.when(F.col("n_done") > 0, "ready").when(F.col("n_done") == 0, "waiting").otherwise("orphan")
    return children.join(done, ["feed", "line_no"], "left_anti").join(loaded, ["parent_feed", "parent_id"], "left").select(
        "feed", "line_no", readiness.alias("readiness"))


CHILD_ROW_READINESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS feed, c.line_no, CASE
  WHEN {id_key_sql(f'c.{own}')} IN (SELECT {id_key_sql(f'p.{column}')} FROM {parent} p JOIN load_result r ON r.feed = '{parent}'
    AND r.line_no = p.line_no WHERE {ok_sql('r.status')} AND {trim_ws_sql(f'p.{column}')} <> '') THEN 'ready'
  WHEN {id_key_sql(f'c.{own}')} IN (SELECT {id_key_sql(column)} FROM {parent} WHERE {trim_ws_sql(column)} <> '') THEN 'waiting'
  ELSE 'orphan' END AS readiness
FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM load_result r WHERE r.feed = '{child}' AND r.line_no = c.line_no AND {ok_sql('r.status')})"""
    for child, own, parent, column in CHILD_FEEDS)


def migrated_clients(clients: DataFrame, type_code: DataFrame) -> DataFrame:
    """``client`` (normalised id) and ``migrated``: whether a loader of companies, properties or individuals brings it to the target."""
    kind = F.col("type_property_name")
    brought = live_client_condition(F.col("client_id"), kind) & client_class(
        F.col("client_id"), F.col("number_of_rooms"), kind, F.col("is_parent_company")).isin("Company", "Property")
    return with_type_name(clients, type_code).groupBy(id_key("client_id").alias("client")).agg(
        F.max(F.coalesce(brought, F.lit(False)) | is_individual(kind)).alias("migrated")).where("client <> ''")


def rows_without_migrated_client(spark: SparkSession, root: str) -> DataFrame:
    """Quotes, order lines and site surveys that would be loaded without a client, and why.

    ``reason`` is 'left out' if the CRM has the client but no loader takes it, 'no client' if the CRM has none, and 'no order'
    for order lines without a quote.
    """
    clients = staged(migrated_clients(table(spark, root, "crm_client").select(
        "client_id", "number_of_rooms", "type_property_id", "is_parent_company", "is_deleted", "is_prospect", "is_admin_company"),
        table(spark, root, "type_code")), "migrated_clients")
    reason = F.when(F.col("migrated"), "").when(~F.col("migrated"), "left out").otherwise("no client")

    def checked(feed: str, *more: str) -> DataFrame:
        rows = table(spark, root, feed).select(F.lit(feed).alias("feed"), "line_no", *more, id_key("crm_client_id").alias("client"))
        return rows.join(clients, "client", "left").select("feed", "line_no", *more, reason.alias("reason"))

    orders = checked("sale_order", "crm_proposal_id")
    # The best client of a proposal's quotes decides: '' comes before 'left out', and that before 'no client'.
    proposals = orders.select(id_key("crm_proposal_id").alias("proposal"), "reason").where("proposal <> ''").groupBy("proposal").agg(
        F.min("reason").alias("reason"))
    lines = table(spark, root, "proposal_line").select(
        F.lit("proposal_line").alias("feed"), "line_no", id_key("crm_proposal_id").alias("proposal")).join(proposals, "proposal", "left")
    return orders.drop("crm_proposal_id").unionAll(checked("site_survey")).unionAll(
        lines.select("feed", "line_no", F.coalesce("reason", F.lit("no order")).alias("reason"))).where("reason <> ''")


ROWS_WITHOUT_MIGRATED_CLIENT_SQL = f"""WITH {CLIENT_TYPED_SQL},
k AS (SELECT {id_key_sql('client_id')} AS client, bool_or(coalesce({LIVE_SQL} AND {CLASS_CASE_SQL} IN ('Company', 'Property'), false)
  OR NOT {NOT_INDIVIDUAL_SQL}) AS migrated FROM c WHERE {trim_ws_sql('client_id')} <> '' GROUP BY 1),
o AS (SELECT 'sale_order' AS feed, line_no, {id_key_sql('crm_client_id')} AS client, {id_key_sql('crm_proposal_id')} AS proposal FROM sale_order),
r AS (SELECT feed, line_no, true AS ordered, client FROM o
  UNION ALL SELECT 'site_survey', line_no, true, {id_key_sql('crm_client_id')} FROM site_survey
  UNION ALL SELECT 'proposal_line', p.line_no, o.line_no IS NOT NULL, o.client FROM proposal_line p
    LEFT JOIN o ON o.proposal = {id_key_sql('p.crm_proposal_id')} AND o.proposal <> '')
SELECT feed, line_no, CASE WHEN NOT bool_or(ordered) THEN 'no order' WHEN count(k.client) > 0 THEN 'left out' ELSE 'no client' END AS reason
FROM r LEFT JOIN k USING (client) GROUP BY feed, line_no HAVING NOT coalesce(bool_or(migrated), false)"""
