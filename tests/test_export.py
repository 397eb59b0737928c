"""The property export jobs against their DuckDB SQL, on the sf0.01 and odd tables."""

import csv
import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.rules import recode
from ledgerline.operators.conform import recode_from
from ledgerline.plans import export as ex
from ledgerline.plans import export_store
from ledgerline.plans import source_audits as sa
from tests.compare import assert_same, duck

CASES = [
    (ex.classify_clients, ex.CLASSIFY_CLIENTS_SQL),
    (ex.live_clients, ex.LIVE_CLIENTS_SQL),
    (ex.class_by_status_counts, ex.CLASS_BY_STATUS_COUNTS_SQL),
    (ex.resolve_lookup_labels, ex.RESOLVE_LOOKUP_LABELS_SQL),
    (ex.recode_property_type, ex.RECODE_PROPERTY_TYPE_SQL),
    (ex.canonical_country, ex.CANONICAL_COUNTRY_SQL),
    (ex.country_canonical_audit, ex.COUNTRY_CANONICAL_AUDIT_SQL),
    (ex.contract_holder_toll_free, ex.CONTRACT_HOLDER_TOLL_FREE_SQL),
    (ex.lookup_blank_defaults, ex.LOOKUP_BLANK_DEFAULTS_SQL),
    (ex.account_manager_name, ex.ACCOUNT_MANAGER_NAME_SQL),
    (ex.client_address_enrich, ex.CLIENT_ADDRESS_ENRICH_SQL),
    (ex.live_property_core, ex.LIVE_PROPERTY_CORE_SQL),
    (ex.export_status_order, ex.EXPORT_STATUS_ORDER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


AUDITS = [
    (sa.property_type_recode_audit, sa.PROPERTY_TYPE_RECODE_AUDIT_SQL),
    (sa.match_key_types, sa.MATCH_KEY_TYPES_SQL),
    (sa.dangling_codes_audit, sa.DANGLING_CODES_AUDIT_SQL),
    (sa.source_key_validation, sa.SOURCE_KEY_VALIDATION_SQL),
]


@pytest.mark.parametrize("fn,sql", AUDITS, ids=[f.__name__ for f, _ in AUDITS])
def test_audits_match_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES + AUDITS, ids=[f.__name__ for f, _ in CASES + AUDITS])
def test_odd_tables_match_sql(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


def test_property_export_shape_and_core_agree(spark, sf001):
    full = ex.property_export(spark, sf001)
    assert len(full.columns) == 83
    assert "TV Models.1" in full.columns and "Notes.1" in full.columns
    core = {r.client_id: r for r in ex.live_property_core(spark, sf001).collect()}
    order = {r.client_id: r.export_pos for r in ex.export_status_order(spark, sf001).collect()}
    rows = full.collect()
    assert len(rows) == len(core)
    for r in rows:
        d = r.asDict()
        c = core[d["CRM Client Id"]]
        assert d["export_pos"] == order[c.client_id]
        assert d["Property Type"] == c.property_type and d["Country"] == c.country
        assert d["Contract Holder"] == c.contract_holder and d["Account Manager"] == c.account_manager
        assert d["Brand Property Code"] == c.brand_property_code and d["Company or Property?"] == "Property"


def test_property_export_written_as_csv(spark, sf001, scratch):
    back = ex.write_property_export(spark, sf001, f"{scratch}/export")
    assert back.count() == ex.live_property_core(spark, sf001).count()
    assert back.columns[0] == "export_pos" and "Notes.1" in back.columns


def test_export_changes(spark, sf001, scratch):
    now, before = ex._labelled(spark, sf001), ex._labelled(spark, sf001, "_prior")
    forth = {r.client_id: r.change for r in ex.export_changes(spark, sf001, f"{scratch}/changes").collect()}
    back = {r.client_id: r.change for r in ex.compare_exports(before, now).collect()}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert set(forth.values()) == set(other) and back == {k: other[v] for k, v in forth.items()}
    assert ex.compare_exports(now, now).count() == 0
    old, new = ({r["CRM Client Id"]: tuple(r) for r in df.collect()} for df in (before, now))
    assert set(forth) == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    sent = spark.read.csv(f"{scratch}/changes", header=True, multiLine=True, escape='"')
    assert len(sent.columns) == 82 and sent.count() == sum(v != "removed" for v in forth.values())


def test_export_fails_without_a_source_column(spark, sf001):
    tables = [ex.table(spark, sf001, t) for t in ("crm_client", "crm_client_detail", "type_code", "crm_address", "crm_person")]
    tables[1] = tables[1].drop("circuit_size")
    with pytest.raises(Exception, match="circuit_size"):
        ex.labelled_properties(*tables)


def test_every_export_path_fails_on_a_repeated_key(spark, sf0001, scratch):
    from ledgerline.plans.loads import load_properties
    from ledgerline.plans.source_audits import SourceKeyError

    os.makedirs(f"{scratch}/tables")
    for file in os.listdir(sf0001):
        if file.startswith(("crm_", "type_code")):
            os.symlink(f"{sf0001}/{file}", f"{scratch}/tables/{file}")
    os.unlink(f"{scratch}/tables/crm_client.parquet")
    clients = spark.read.parquet(f"{sf0001}/crm_client.parquet")
    clients.union(clients.limit(1)).write.parquet(f"{scratch}/tables/crm_client.parquet")
    for export in (ex.property_export, ex.live_property_core, ex.export_changes, lambda *a: load_properties(*a, send=None)):
        with pytest.raises(SourceKeyError, match="crm_client.client_id: 0 null, 1 repeated"):
            export(spark, f"{scratch}/tables")


def test_files_of_the_export_are_in_order(spark, sf001, scratch):
    ex.write_property_export(spark, sf001, f"{scratch}/export")
    places = []
    for file in sorted(glob.glob(f"{scratch}/export/*.csv")):
        with open(file, newline="", encoding="utf-8") as f:
            places += [int(r["export_pos"]) for r in csv.DictReader(f)]
    assert places == list(range(len(places))) and places
    # The export is sorted before it is pinned; writing it sorts nothing.
    plan = ex.property_export(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Sort \[(\w+)#", plan)) <= {"__pos_part"}  # one row for each partition


def test_only_parts_that_changed_are_read(spark, scratch):
    rows = spark.range(400).selectExpr("cast(id AS string) AS `CRM Client Id`", "if(id % 3 = 0, null, 'x') AS a", "if(id % 3 = 0, 'x', null) AS b")
    later = rows.where("`CRM Client Id` <> '7'").selectExpr("`CRM Client Id`", "if(`CRM Client Id` = '9', b, a) AS a", "if(`CRM Client Id` = '9', a, b) AS b")
    for name, df in (("old", rows), ("new", later), ("same", rows.repartition(3))):
        export_store.store_export(df, f"{scratch}/{name}", "CRM Client Id")
    assert export_store.changed_parts(spark, f"{scratch}/same", f"{scratch}/old") == []
    parts = export_store.changed_parts(spark, f"{scratch}/new", f"{scratch}/old")
    assert len(parts) == 2
    for name in ("old", "new"):  # what isn't needed can't be read
        for folder in glob.glob(f"{scratch}/{name}/rows/export_part=*"):
            if int(folder.split("=")[-1]) not in parts:
                for file in glob.glob(f"{folder}/*.parquet"):
                    with open(file, "wb") as f:
                        f.write(b"not a table")
    new, old = (export_store.read_parts(spark, f"{scratch}/{name}", parts) for name in ("new", "old"))
    assert {(r.client_id, r.change) for r in ex.compare_exports(new, old).collect()} == {("7", "removed"), ("9", "changed")}


def test_a_kept_export_serves_the_next_comparison(spark, sf0001, scratch):
    ex.export_changes(spark, sf0001, f"{scratch}/a", store=f"{scratch}/first")
    assert ex.export_changes(spark, sf0001, f"{scratch}/b", previous=f"{scratch}/first").count() == 0


def test_recoding_by_a_table_equals_recoding_by_branches(spark):
    branches = [(("Hotel ", "inn"), "Hotel"), (("INN", "Motel"), "Motel"), (("gone",), None)]
    table = spark.createDataFrame([(i, v, t) for i, (values, t) in enumerate(branches) for v in values] + [(0, None, "x")],
                                  "branch int, value string, target string")
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(["hotel", "Inn ", "motel", "Spa", None, "", "inn"])], "i int, kind string")
    got = recode_from(rows, "kind", table, "new").orderBy("i")
    assert got.columns == ["i", "kind", "new"]
    assert [r.new for r in got.collect()] == [r[0] for r in rows.orderBy("i").select(recode(F.col("kind"), branches)).collect()]
    assert recode_from(rows.union(rows.selectExpr("99", "'Gone'")), "kind", table).where("i = 99").first().kind is None
