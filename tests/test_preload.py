"""Jobs before a load, against SQL on the given tables and against rows written by hand."""

import pytest

from ledgerline.plans import preload
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (preload.lead_merge_candidates, preload.LEAD_MERGE_CANDIDATES_SQL),
    (preload.child_row_readiness, preload.CHILD_ROW_READINESS_SQL),
    (preload.consolidate_leads, preload.CONSOLIDATE_LEADS_SQL),
    (preload.rows_without_migrated_client, preload.ROWS_WITHOUT_MIGRATED_CLIENT_SQL),
])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_later_export_overwrites_the_columns_it_carries(spark):
    earlier = spark.createDataFrame(
        [(1, " a1 ", "Old", "x", "1"), (2, "A1", "Newer", "NULL", "1"), (3, "B2", "Only", "y", None), (4, " ", "No id", "z", "")],
        "line_no long, crm_client_id string, company_name string, fax string, import_status string")
    later = spark.createDataFrame([(9, "A1", "Last", "t"), (8, "a1", "First", "s"), (1, "C3", None, "u")],
                                  "line_no long, crm_client_id string, company_name string, new_type string")
    merged = preload.merge_exports(earlier, later)
    assert merged.columns == ["crm_client_id", "company_name", "fax", "new_type"]
    assert sorted(map(tuple, merged.collect())) == [("A1", "Last", "", "t"), ("B2", "Only", "y", None), ("C3", "", None, "u")]
    again = preload.merge_exports(earlier, later.unionAll(later))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_order_totals(spark):
    orders = spark.createDataFrame([(1, "p1", "$1,100.00"), (2, "P2", "5"), (3, None, "0"), (4, "p4", "12 USD"), (5, "p5", "10.005")],
                                   "line_no long, crm_proposal_id string, amount_total string")
    lines = spark.createDataFrame(
        [(" P1", "2", "$500", None), ("p1", "1", "200.", "50%"), ("p2", "1", "5", " "), ("p2", "one", "5", "0"), (None, "1", "1", ""),
         ("p4", "-1", ".5", "0"), ("p5", "1", "10", "")],
        "crm_proposal_id string, quantity string, unit_price string, discount string")
    assert sorted(map(tuple, preload.check_totals(orders, lines).collect())) == [
        (1, 1100.0, 2, 0, 1100.0, True), (2, 5.0, 2, 1, 5.0, False), (3, 0.0, 0, 0, 0.0, True), (4, None, 1, 0, -0.5, False),
        (5, 10.005, 1, 0, 10.0, False)]


def test_leads_linked_by_a_chain_survive_under_the_first_id(spark):
    columns = "line_no long, crm_client_id string, company_name string, street string, city string"
    earlier = spark.createDataFrame([(5, "z9", "Inn", "1 Way", "Ems"), (7, " b2 ", "Inn", "1 way.", "EMS"), (8, "B2", "Pub", "2 Way", "Ems"),
                                     (9, None, "Pub", "2 Way", "Ems"), (10, "Q", "NULL", "2 Way", "Ems")], columns)
    later = spark.createDataFrame([(1, "A1", "Pub", "2 Way", "Ems"), (2, "A1", "Bar", "3 Way", "Ems"), (3, "c3", "bar", "3 way", "ems"),
                                   (4, "D4", "NULL", "2 Way", "Ems")], columns)
    found = {r.lead_id: r.survivor_id for r in preload.lead_survivors([earlier, later]).collect()}
    assert found == {"Z9": "Z9", "B2": "Z9", "A1": "Z9", "C3": "Z9", "Q": "Q", "D4": "D4"}
    assert preload.lead_survivors([earlier.limit(0), later.limit(0)]).count() == 0


def test_moved_rows_carry_the_surviving_id(spark, odd_dir, scratch):
    result = preload.consolidate_leads(spark, odd_dir, f"{scratch}/moved").collect()
    survivor = {i: r.survivor_id for r in result for i in r.lead_ids}
    key = lambda v: v and v.strip().upper()
    before = {r.line_no: r for r in spark.read.parquet(f"{odd_dir}/lead_note.parquet").collect()}
    after = spark.read.parquet(f"{scratch}/moved/lead_note.parquet").collect()
    assert len(after) == len(before)
    for r in after:
        old = before[r.line_no]
        assert r.crm_lead_id == survivor.get(key(old.crm_lead_id), old.crm_lead_id) and r.body == old.body
