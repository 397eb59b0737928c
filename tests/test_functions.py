"""Cell functions and rules on small made-up rows, odd values included."""

from pyspark.sql import functions as F

from ledgerline.functions import (
    WHITESPACE,
    canonical_country,
    concat_text,
    first_non_blank,
    if_null,
    null_tokens,
    parse_mixed_date,
    recode_property_type,
    status_text,
    strip_control_chars,
    trim_or_missing,
    trim_unicode,
)
from ledgerline.operators.conform import client_class


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whitespace_set_is_python_isspace():
    assert len(WHITESPACE) == 29 and all(c.isspace() for c in WHITESPACE)


def test_tokens_are_exact(spark):
    assert one_col(spark, ["NULL", "N/A", " ", "00501", "NULL ", "none", "", None], null_tokens) == \
        [None, None, " ", "00501", "NULL ", "none", None, None]


def test_strip_control_chars_keeps_tab_lf_cr_del(spark):
    assert one_col(spark, ["a\x01\tb", "x\x7f \r\ny\x1f", None], strip_control_chars) == ["a\tb", "x\x7f \r\ny", None]


def test_trim_unicode_and_trim_or_missing(spark):
    assert one_col(spark, ["\tx ", None, " ", "　a b "], trim_unicode) == ["x", "", "", "a b"]
    assert one_col(spark, [None, "  ", " 1 ", "\t1", "NULL"], trim_or_missing) == [None, "", "1", "1", None]


def test_country_aliases(spark):
    assert one_col(spark, ["us", "Brazil", "Brazil ", "UNITED STATES", None, " USA", "usa  ", "uae"], canonical_country) == \
        ["United States", "Brazil", "Brazil", "UNITED STATES", None, " USA", "United States", "United Arab Emirates"]


def test_recode_first_branch_and_no_chain(spark):
    assert one_col(spark, ["multi-family", "Housing ", "MDU", "equipment SALES", "Hotel/Resort", "Other", None],
                   recode_property_type) == ["MDU", "MDU", "MDU", "NULL", "Hotel", "NULL", None]


def test_blank_fallbacks(spark):
    df = spark.createDataFrame([(" ", "b"), (None, ""), ("a ", "b")], "a string, b string")
    assert [r[0] for r in df.select(first_non_blank("a", "b")).collect()] == ["b", None, "a "]
    df2 = spark.createDataFrame([("", "b"), (None, "b")], "a string, b string")
    assert [r[0] for r in df2.select(if_null("a", F.col("b"))).collect()] == ["", "b"]
    df3 = spark.createDataFrame([(None, None), ("Ann", None)], "f string, l string")
    assert [r[0] for r in df3.select(concat_text("f", "l")).collect()] == [" ", "Ann "]


def test_status_text(spark):
    df = spark.createDataFrame([(" created ", None), (None, "x"), (None, None), ("  ", "x"), ("", "")],
                               "status string, error string")
    assert [r[0] for r in df.select(status_text("status", "error")).collect()] == ["created", "Error: x", "", "", ""]


def test_classification_rules(spark):
    rows = [("a", 2, "Agent", None), ("b", 1, "Agent", None), ("c", None, "Hotel", 1), ("d", None, None, 1),
            ("e", None, "hotel ", None), ("f", 0, None, None), ("E88EDCFA-A18E-49C4-BC4E-B309544C7E96", 0, "Agent", 0)]
    df = spark.createDataFrame(rows, "id string, rooms int, t string, parent int")
    got = [r[0] for r in df.select(client_class(F.col("id"), F.col("rooms"), F.col("t"), F.col("parent"))).collect()]
    assert got == ["Property", "Company", "Property", "Company", "Property", "Unknown", "Property"]


def test_mixed_dates(spark):
    got = one_col(spark, ["2/3/2020", "02-30-2020", " 2021-05-06 ", "2021-05-06 07:08:09", "2021/05/06", "x", None],
                  parse_mixed_date)
    assert [str(x) if x else None for x in got] == ["2020-02-03", None, "2021-05-06", "2021-05-06", None, None, None]


def test_flag_filters(spark):
    from ledgerline.operators.conform import where_flags_unset, where_not_value, where_value

    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "f int")
    assert sorted((r.f is None, r.f) for r in where_flags_unset(df, ["f"]).collect()) == [(False, 0), (True, None)]
    assert sorted((r.f is None, r.f) for r in where_not_value(df, "f", 1).collect()) == [(False, 0), (False, 2), (True, None)]
    assert [r.f for r in where_value(df, "f", 2).collect()] == [2]


def test_statuses_land_on_their_rows_after_a_resume(spark):
    from ledgerline.plans.ledger import attach_status

    rows = spark.createDataFrame([(i, "old") for i in range(5)], "line_no long, import_status string")
    # Made-up ledger for the test: a run resumed at row 2 sent rows 2 and 3.
    results = spark.createDataFrame(
        [("f", 1, 2, 0, 1, "created", None, None), ("f", 1, 3, 0, 1, None, "boom", None)],
        "feed string, run_seq int, line_no long, batch_no long, attempts int, status string, error string, logged_at timestamp_ntz")
    got = {r.line_no: r.import_status for r in attach_status(rows, results, "f").collect()}
    assert got == {0: "old", 1: "old", 2: "created", 3: "Error: boom", 4: "old"}
    blank = {r.line_no: r.import_status for r in attach_status(rows, results, "f", keep_previous=False).collect()}
    assert blank[0] == "" and blank[2] == "created"


def test_key_tables_mark_exclude_and_label(spark):
    from ledgerline.operators.conform import exclude_keys, join_derived, mark_keys, project_as

    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, n int")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert sorted(r.n for r in exclude_keys(df, "id", keys).collect()) == [2]
    assert sorted(r.n for r in exclude_keys(df, "id", ["a"]).collect()) == [2]
    assert {r.n: r.hit for r in mark_keys(df, "id", keys, "hit").collect()} == {1: True, 2: False, 3: False}
    assert {r.n: r.hit for r in mark_keys(df, "id", ["b"], "hit").collect()} == {1: False, 2: True, 3: False}
    classes = spark.createDataFrame([("a", "Property"), ("b", "Company")], "id string, class string")
    assert [r.n for r in join_derived(df, classes, "id", F.col("class") == "Property").collect()] == [1]
    out = project_as(df, [("Notes", "id"), ("Count", F.col("n") * 2), ("Notes", F.lit("x"))])
    assert out.columns == ["Notes", "Count", "Notes.1"]


def test_lookup_labels_replace_columns_of_the_same_name(spark):
    from ledgerline.operators import conform

    # Made-up code table for the test: one lookup with many codes, one with few, a repeated code.
    codes = [(i, "big", f"label {i}", None, 1) for i in range(300)] + [(1000, "small", "x", None, 1),
                                                                      (1000, "small", "a", None, 1)]
    type_code = spark.createDataFrame(codes, "type_id long, lookup string, type_name string, old_type_id long, is_active int")
    df = spark.createDataFrame([(5, 1000), (None, 7), (299, None), (400, 1000)], "b long, s long")
    lookups = [("b", "big", "b_name"), ("s", "small", "s_name")]
    by_join = {(r.b, r.s): (r.b_name, r.s_name) for r in conform.lookup_labels(df, type_code, lookups).collect()}
    assert by_join == {(5, 1000): ("label 5", "a"), (None, 7): (None, None), (299, None): ("label 299", None),
                       (400, 1000): (None, "a")}
    named = df.withColumn("b_name", F.lit("old"))
    again = conform.lookup_labels(named, type_code, lookups)
    assert again.columns == ["b", "s", "b_name", "s_name"]
    assert {(r.b, r.s): (r.b_name, r.s_name) for r in again.select("b", "s", "b_name", "s_name").collect()} == by_join
