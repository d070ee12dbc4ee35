"""Operators on the odd inputs their rules exist for (all rows made up here)."""

from __future__ import annotations

import os

import pytest
from delivery_rows import line_frame
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regionledger.operators import (
    BANK,
    ESTATE,
    NETWORK,
    clean_lines,
    last_per_key,
    number_rows,
    pivot_sources,
    rejected_lines,
    require,
    sum_by_key,
)
from regionledger.plans.totals import invalid_amounts, tagged_totals_from, totals_of
from regionledger.sources.landing import file_manifest
from regionledger.sources.text import read_totals, write_records


def bank_line(field3: str, amount: str, province: str) -> str:
    fields = ["id", "", "", field3, amount] + [""] * 16 + [province, "z"]
    return ",".join(fields)


def test_bank_keeps_empty_amount_and_totals_quarantine_it(spark):
    lines = line_frame(spark, "bank", [bank_line("x", "", "广东省"), bank_line("x", "5", "广东省")])
    kept = clean_lines(lines, BANK)
    assert sorted(r.amount for r in kept.collect()) == ["", "5"]
    assert [r.amount for r in invalid_amounts(kept).collect()] == [""]
    assert [(r.province, r.total) for r in totals_of(kept).collect()] == [("广东省", 5)]


def test_header_line_is_kept_then_quarantined(spark):
    header = "项目编号,省份,城市,类型,投资额,月份,开发商,状态,来源"
    kept = clean_lines(line_frame(spark, "estate", [header, "p,北京市,c,t,10,m,d,s,x"]), ESTATE)
    assert kept.count() == 2
    assert [r.province for r in invalid_amounts(kept).collect()] == ["省份"]
    assert [r.total for r in totals_of(kept).collect()] == [10]


def test_space_counts_as_present_and_keys_are_not_trimmed(spark):
    lines = line_frame(spark, "estate", ["p, ,c,t,1,m,d,s,x", "p,北京市 ,c,t,2,m,d,s,x", "p,北京市,c,t,3,m,d,s,x"])
    got = {r.province: r.total for r in totals_of(clean_lines(lines, ESTATE)).collect()}
    assert got == {" ": 1, "北京市 ": 2, "北京市": 3}


def test_repeated_lines_count_each_time(spark):
    line = "p,北京市,c,t,7,m,d,s,x"
    got = totals_of(clean_lines(line_frame(spark, "estate", [line, line, line]), ESTATE)).first()
    assert got.total == 21


def test_reject_reasons_in_order(spark):
    lines = line_frame(
        spark,
        "network",
        [
            "o,b,p,,t,c,1,,s,z",
            "o,b,p,,t,c,1,5,s,z",
            "o,b,p,北京市,t,c,1,,s,z",
            "o,b,p,北京市,t,c,1,5,s",
            "",
            ",,,",
        ],
    )
    got = sorted((r.value, r.n_fields, r.reason) for r in rejected_lines(lines, NETWORK).collect())
    assert got == sorted(
        [
            ("o,b,p,,t,c,1,,s,z", 10, "missing_key"),
            ("o,b,p,,t,c,1,5,s,z", 10, "missing_key"),
            ("o,b,p,北京市,t,c,1,,s,z", 10, "missing_required"),
            ("o,b,p,北京市,t,c,1,5,s", 9, "arity"),
            ("", 1, "arity"),
            (",,,", 0, "arity"),
        ]
    )


def test_sum_overflow_fails_instead_of_wrapping(spark):
    df = spark.createDataFrame([("k", 9223372036854775807), ("k", 1)], "k string, a long")
    with pytest.raises(PySparkException):
        sum_by_key(df, "k", "a").collect()
    with pytest.raises(PySparkException):
        sum_by_key(df, "k", "a").count()


def test_partial_sums_may_leave_the_range_when_the_total_does_not(spark):
    rows = [("k", 9223372036854775807), ("k", 9223372036854775807), ("k", -9223372036854775807), ("k", -5)]
    df = spark.createDataFrame(rows, "k string, a long").repartition(4)
    assert sum_by_key(df, "k", "a").first().total == 9223372036854775802


def test_pivot_places_values_and_keeps_largest_duplicate(spark):
    long_df = spark.createDataFrame(
        [("广东省", "bank", 5), ("广东省", "bank", 7), ("广东省", "estate", 1), ("北京市", "network", 2)],
        "province string, source string, total long",
    )
    got = {r.province: (r.bank, r.estate, r.network) for r in pivot_sources(long_df, "province", ["bank", "estate", "network"]).collect()}
    assert got == {"广东省": (7, 1, None), "北京市": (None, None, 2)}


def test_file_manifest_skips_markers_hidden_empty_and_dirs(spark):
    listing = spark.createDataFrame(
        [
            (".", "dir", None),
            ("..", "dir", None),
            ("b.csv", "file", 5),
            ("a.csv", "file", 3),
            ("_x", "file", 4),
            (".lock", "file", 4),
            ("e.csv.tmp", "file", 0),
            ("sub", "dir", None),
        ],
        "entry_name string, entry_type string, size_bytes long",
    )
    assert [tuple(r) for r in file_manifest(listing).orderBy("slot").collect()] == [(1, "a.csv", 3), (2, "b.csv", 5)]


def test_number_rows_is_consecutive_per_group(spark):
    rows = [(s, f"k{i:04d}") for s in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "s string, k string").repartition(7)
    numbered = number_rows(df, ["k"], within=["s"]).collect()
    for s in ("a", "b"):
        got = sorted((r.line_no, r.k) for r in numbered if r.s == s)
        assert got == [(i + 1, f"k{i:04d}") for i in range(500)]


def test_number_rows_orders_by_utf8_bytes(spark):
    keys = ["\t上海市", " 北京市", "广东省", "北京市", "香港特别行政区", "Z", "a"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.k for r in number_rows(df, ["k"]).orderBy("line_no").collect()]
    assert got == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_require_fails_even_when_only_counted(spark):
    df = spark.createDataFrame([(1,), (None,)], "v int")
    guarded = require(df, F.col("v").isNotNull(), F.lit("missing v"))
    with pytest.raises(PySparkException):
        guarded.count()


def test_last_per_key_takes_greatest_order(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "c"), ("k", 2, "b")], "k string, n int, v string")
    assert last_per_key(df, "k", "n", ["v"]).first().v == "c"


def test_tagged_read_uses_only_the_parent_folder(spark, scratch):
    root = os.path.join(scratch, "bank-study", "count")
    totals = spark.createDataFrame([("广东省", 5)], "province string, total long")
    for folder in ("bank", "estate", "misc"):
        write_records(totals, os.path.join(root, folder), ["province", "total"])
    got = sorted((r.source or "", r.province, r.total) for r in tagged_totals_from(spark, root).collect())
    assert got == [("", "广东省", 5), ("bank", "广东省", 5), ("estate", "广东省", 5)]


def test_overwrite_replaces_only_the_target(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    one = spark.createDataFrame([("x", 1)], "province string, total long")
    two = spark.createDataFrame([("y", 2)], "province string, total long")
    write_records(one, a, ["province", "total"])
    write_records(one, b, ["province", "total"])
    write_records(two, a, ["province", "total"])
    assert [tuple(r) for r in read_totals(spark, a).collect()] == [("y", 2)]
    assert [tuple(r) for r in read_totals(spark, b).collect()] == [("x", 1)]


def test_totals_can_fail_on_the_first_invalid_amount(spark):
    kept = clean_lines(line_frame(spark, "estate", ["p,北京市,c,t,1.5,m,d,s,x", "p,北京市,c,t,2,m,d,s,x"]), ESTATE)
    assert totals_of(kept).first().total == 2
    with pytest.raises(PySparkException, match="1.5"):
        totals_of(kept, on_invalid="error").collect()
    with pytest.raises(ValueError):
        totals_of(kept, on_invalid="ignore")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules_hold_with_and_without_ansi_mode(spark, ansi):
    from regionledger.functions import parse_amount, to_report_units

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("k", 9223372036854775807), ("k", 1)], "k string, a long")
        with pytest.raises(PySparkException):
            sum_by_key(df, "k", "a").collect()
        amounts = spark.createDataFrame([("9223372036854775808",), ("+7",), (" 7",)], "v string")
        assert [r.p for r in amounts.select(parse_amount("v").alias("p")).collect()] == [None, 7, None]
        units = spark.createDataFrame([(-999999,), (199999999,)], "v long")
        assert [r.u for r in units.select(to_report_units("v").alias("u")).collect()] == [0.0, 1.99]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
