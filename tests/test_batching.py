"""Positions and batches: gap-free for any partitioning, whole groups, and the small made-up cases."""

from pyspark.sql import functions as F

from ledgerline.operators.batching import batch_by_group, batch_by_rows, keys_first_seen, pack_batches, row_range
from ledgerline.operators.positions import rank_by, with_positions


def test_positions_gap_free_for_any_partitioning(spark):
    base = spark.range(0, 5000, 3).select((F.col("id") * 7 + 11).alias("line_no"))
    for parts in (1, 3, 17):
        got = sorted((r.line_no, r.row_pos) for r in rank_by(base.repartition(parts)).collect())
        assert [p for _, p in got] == list(range(len(got)))
        assert [k for k, _ in got] == sorted(k for k, _ in got)


def test_positions_multi_column_order_with_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "a")], "line_no long, rel string")
    out = with_positions(df, [F.col("rel").asc_nulls_last(), F.col("line_no")], "pos").collect()
    assert sorted((r.pos, r.line_no) for r in out) == [(0, 3), (1, 4), (2, 1), (3, 2)]


def test_batch_by_rows_with_start(spark):
    rows = rank_by(spark.range(250).select(F.col("id").alias("line_no")))
    got = {r.row_pos: r.batch_id for r in batch_by_rows(rows, 100, 10).collect()}
    assert min(got) == 10 and got[10] == 0 and got[109] == 0 and got[110] == 1 and got[249] == 2
    assert batch_by_rows(rows, 100, 300).count() == 0


def test_row_range(spark):
    rows = rank_by(spark.range(20).select(F.col("id").alias("line_no")))
    assert sorted(r.row_pos for r in row_range(rows, 5, 8).collect()) == [5, 6, 7]


def test_whole_group_batches(spark):
    keys = ["B", "A", "B", "", "C", "A"]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "line_no long, key string")
    rows = batch_by_group(rank_by(df), "key", 2)
    packed = {r.batch_id: r.items for r in pack_batches(rows, ["group_seq", "line_no"], "line_no").collect()}
    assert packed == {0: [0, 2, 1, 5], 1: [3, 4]}
    seen = {r.key: r.group_seq for r in keys_first_seen(rank_by(df), "key").collect()}
    assert seen == {"B": 0, "A": 1, "": 2, "C": 3}


def test_group_key_must_exist(spark):
    df = spark.createDataFrame([(0, "x")], "line_no long, other string")
    try:
        batch_by_group(rank_by(df), "key", 2)
    except ValueError as exc:
        assert "absent" in str(exc)
    else:
        raise AssertionError("missing key column must fail")


def test_max_before_splits_hot_keys(spark):
    from ledgerline.operators.prefix import max_before

    # One hot key with most rows, spread over many partitions, and a few small keys.
    rows = [("hot", i, (i * 37) % 101) for i in range(3000)] + [("k", i, i % 5) for i in range(7)] + [("z", 0, None)]
    df = spark.createDataFrame(rows, "key string, line_no long, v long").repartition(9)
    got = {(r.key, r.line_no): r.max_before for r in max_before(df, "key", "line_no", "v").collect()}
    best = {}
    for key, line, v in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(key, line)] == best.get(key), (key, line)
        if v is not None:
            best[key] = v if best.get(key) is None else max(best[key], v)


def test_positions_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "line_no long")
    assert rank_by(empty).count() == 0
    assert with_positions(empty, [F.col("line_no")]).count() == 0
    one = spark.createDataFrame([(42,)], "line_no long")
    assert [tuple(r) for r in rank_by(one).collect()] == [(42, 0)]
    assert [tuple(r) for r in rank_by(one, buckets=1).collect()] == [(42, 0)]


def test_null_ordered_sorts(spark):
    from ledgerline.operators.batching import sort_nulls_first, sort_nulls_last

    df = spark.createDataFrame([(0, "b"), (1, None), (2, "a")], "line_no long, k string")
    assert [r.k for r in sort_nulls_first(df, F.col("k"), "line_no").collect()] == [None, "a", "b"]
    assert [r.k for r in sort_nulls_last(df, F.col("k"), "line_no").collect()] == ["a", "b", None]


def test_rank_by_matches_sorted_order_on_clumped_values(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.one_of(st.integers(-10**12, 10**12), st.integers(0, 50), st.integers(10**15, 10**15 + 30))

    @settings(max_examples=12, deadline=None)
    @given(st.sets(values, max_size=300), st.integers(1, 9))
    def check(keys, parts):
        df = spark.createDataFrame([(k,) for k in keys], "line_no long").repartition(parts)
        got = sorted((r.row_pos, r.line_no) for r in rank_by(df, buckets=5).collect())
        assert [k for _, k in got] == sorted(keys)
        assert [p for p, _ in got] == list(range(len(keys)))

    check()
