"""Table access: lazy per-name reads, and pruned scans."""

from ledgerline.sources import Tables, read_table, table_path


def test_tables_read_by_name(spark, sf001):
    t = Tables(spark, sf001)
    assert t.crm_person.count() == t["crm_person"].count() > 0
    assert table_path(sf001 + "/", "type_code") == f"{sf001}/type_code.parquet"
    df = read_table(spark, sf001, "crm_client").select("client_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<client_id:string>" in plan
