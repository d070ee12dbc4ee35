"""Column functions on small inputs built here, odd cases included."""

from __future__ import annotations

import pytest
from compare import evaluates_python
from pyspark.sql import functions as F

from regionledger.functions import (
    base_units_from_double_text,
    base_units_from_exact_text,
    extract_region,
    is_valid_amount,
    join_record,
    number_text,
    parse_amount,
    split_fields,
    strip_bom,
    to_report_units,
    trim_key,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,,b", ["a", "", "b"]),
        ("a,b,,", ["a", "b"]),
        ("a, ", ["a", " "]),
        ('"x,y"', ['"x', 'y"']),
        ("", [""]),
        (",,,", []),
        (",a", ["", "a"]),
        ("a, ", ["a", " "]),
    ],
)
def test_split_fields(spark, line, fields):
    assert one(spark, split_fields("v"), line) == fields


@pytest.mark.parametrize(
    "address, region",
    [
        ("广东省深圳市南山区", "广东省"),
        ("广西壮族自治区南宁市省道101", "广西壮族自治区"),
        ("北京市朝阳区", "北京市"),
        ("深圳市南山区", "深圳市"),
        ("北京市东城区省府路", "北京市东城区省"),
        ("香港特别行政区", "香港特别行政区"),
        ("内蒙古自治区呼和浩特市", "内蒙古自治区"),
        ("新疆维吾尔自治区省道", "新疆维吾尔自治区"),
        (" 广东省广州市", " 广东省"),
        ("　湖南省长沙市", "　湖南省"),
        ("市场街", "市"),
    ],
)
def test_extract_region(spark, address, region):
    assert one(spark, extract_region("v"), address) == region


@pytest.mark.parametrize(
    "text, value",
    [
        ("+12", 12),
        ("-12", -12),
        ("007", 7),
        ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808),
        ("12 ", None),
        (" 12", None),
        ("1.5", None),
        ("1e3", None),
        ("", None),
        ("9223372036854775808", None),
        ("１２", None),
        ("￥12", None),
        ("N/A", None),
        ("12\n", None),
        ("+", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, value):
    assert one(spark, parse_amount("v"), text) == value
    assert one(spark, is_valid_amount("v"), text) is (value is not None)


def test_trim_key_keeps_ideographic_space(spark):
    assert one(spark, trim_key("v"), "\t 北京市 \x00\r\n") == "北京市"
    assert one(spark, trim_key("v"), "　北京市") == "　北京市"


def test_strip_bom(spark):
    assert one(spark, strip_bom("v"), "\ufeff山东省,593") == "山东省,593"
    assert one(spark, strip_bom("v"), "山东省\ufeff") == "山东省\ufeff"


@pytest.mark.parametrize(
    "text, base",
    [("0.29", 28999999), ("1.13", 112999999), ("1024.09", 102408999999), ("10", 1000000000), ("x", None)],
)
def test_base_units_through_double(spark, text, base):
    assert one(spark, base_units_from_double_text("v"), text) == base


@pytest.mark.parametrize(
    "text, base",
    [
        ("1.13", 113000000),
        ("8577.13", 857713000000),
        ("-2.5", -250000000),
        ("0.000000019", 1),
        ("10", 1000000000),
        ("x", None),
        ("NaN", None),
    ],
)
def test_base_units_exact(spark, text, base):
    assert one(spark, base_units_from_exact_text("v"), text) == base


def test_double_conversion_rejects_nan_and_overflow(spark):
    assert one(spark, base_units_from_double_text("v"), "NaN") is None
    assert one(spark, base_units_from_double_text("v"), "1e30") is None


@pytest.mark.parametrize(
    "yuan, units",
    [(199999999, 1.99), (-1999999, -0.01), (-999999, 0.0), (1000000000000000, 1.0e7), (9223372036854775807, 92233720368.54)],
)
def test_report_units(spark, yuan, units):
    out = one(spark, to_report_units("v"), yuan, "v long")
    assert out == units
    assert str(out) != "-0.0"


def test_number_text_matches_jvm_format(spark):
    rows = spark.createDataFrame([(x,) for x in [12.0, 0.5, -0.01, 0.0, 5430.5, 1.0e7, 1.23456e8]], "v double")
    assert [r.t for r in rows.select(number_text("v").alias("t")).collect()] == [
        "12.0",
        "0.5",
        "-0.01",
        "0.0",
        "5430.5",
        "1.0E7",
        "1.23456E8",
    ]


def test_join_record_keeps_null_positions(spark):
    df = spark.createDataFrame([("a", None, 1.0)], "a string, b string, c double")
    assert df.select(join_record("a", "b", "c").alias("v")).first().v == "a,,1.0"


def test_negative_zero_never_printed(spark):
    df = spark.createDataFrame([(-999999,)], "v long")
    assert df.select(number_text(to_report_units("v")).alias("t")).first().t == "0.0"


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a,b",)], "v string").select(
        extract_region(F.get(split_fields("v"), 0)).alias("r"), parse_amount("v").alias("a")
    )
    assert not evaluates_python(df)
