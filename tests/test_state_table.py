"""State tables: merges equal a plain dictionary, touch only their parts, and leave the old state when they end early."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import state_table
from ledgerline.operators.state_table import merge_into, read_state
from ledgerline.plans import ledger as lg
from tests.compare import assert_same, duck, rows_of_spark

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("note", T.StringType())])


def changes(spark, rows):
    return spark.createDataFrame([(k, n, f"note {n}") for k, n in rows.items()], SCHEMA)


def state(spark, path):
    return {r.k: r.n for r in read_state(spark, path, SCHEMA).collect()}


def test_merges_equal_a_dictionary(spark, scratch):
    rng, expected, path = random.Random(1), {}, f"{scratch}/state"
    assert state(spark, path) == {}
    for step in range(5):
        new = {rng.choice([None, "", *map(str, range(40))]): 100 * step + i for i in range(12)}
        expected |= new
        merge_into(path, changes(spark, new), ["k"])
        assert state(spark, path) == expected
    assert read_state(spark, path, SCHEMA).count() == len(expected)


def test_a_merge_writes_only_the_parts_of_its_keys(spark, scratch):
    path = f"{scratch}/state"
    assert len(merge_into(path, changes(spark, {str(i): i for i in range(200)}), ["k"], parts=8)) == 8
    before = set(Path(path).rglob("*.parquet"))
    touched = merge_into(path, changes(spark, {"7": -7}), ["k"], parts=99)
    assert len(touched) == 1
    files = {f.relative_to(path).parts for f in set(Path(path).rglob("*.parquet")) - before}
    assert {f[0] for f in files} == {"changes", "parts", "versions"}
    assert {f[2] for f in files if f[0] == "parts"} == {f"state_part={touched[0]}"}
    assert state(spark, path) == {str(i): i for i in range(200)} | {"7": -7}
    assert merge_into(path, changes(spark, {}), ["k"]) == []


def test_a_merge_that_ends_before_its_version_leaves_the_old_state(spark, scratch, monkeypatch):
    path = f"{scratch}/state"
    merge_into(path, changes(spark, {"a": 1, "b": 2}), ["k"])

    class Gone:
        """Stands for a job that is lost after the parts are written."""
        def table(self, _):
            raise KeyboardInterrupt
    with monkeypatch.context() as lost, pytest.raises(KeyboardInterrupt):
        lost.setattr(state_table, "pa", Gone())
        merge_into(path, changes(spark, {"a": 9, "c": 3}), ["k"])
    assert state(spark, path) == {"a": 1, "b": 2}
    merge_into(path, changes(spark, {"a": 9, "c": 3}), ["k"])
    assert state(spark, path) == {"a": 9, "b": 2, "c": 3}


def test_lead_state_takes_runs_in_any_order_and_twice(spark, sf0001, scratch):
    runs = [r[0] for r in lg.ledger(spark, sf0001).where("feed = 'lead_client'").select("run_seq").distinct().orderBy(F.desc("run_seq")).collect()]
    path = f"{scratch}/leads"
    first = lg.migrated_lead_state(spark, sf0001, path, runs=runs[:1])
    assert {r.last_run for r in first.collect()} == {runs[0], None}
    whole = lg.migrated_lead_state(spark, sf0001, path, runs=runs[1:] + runs[:1])
    assert_same(whole, duck(sf0001), lg.MIGRATED_LEAD_STATE_SQL)
    assert sorted(rows_of_spark(lg.migrated_lead_state(spark, sf0001, path, runs=runs[:1])), key=repr) == sorted(rows_of_spark(whole), key=repr)
