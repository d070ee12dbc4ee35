"""Properties over generated lines, checked against plain-Python models."""

from __future__ import annotations

from delivery_rows import line_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regionledger.functions import extract_region, split_fields
from regionledger.operators import ESTATE, clean_lines
from regionledger.plans.totals import totals_of

PIECES = st.sampled_from(["", " ", "a", "省", "市", "自治区", '"', "12", "-3", "+7", "007", "1.5", "广东省", "北京市"])
LINE = st.lists(PIECES, min_size=0, max_size=12).map(",".join)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def java_split(line: str) -> list[str]:
    """Model: split at commas, then drop trailing empty pieces (one empty field for '')."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def region_model(address: str) -> str:
    for marker in ("省", "自治区"):
        if marker in address:
            address = address[: address.index(marker) + len(marker)]
    if "省" not in address and "自治区" not in address and "市" in address:
        address = address[: address.index("市") + 1]
    return address


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=20))
def test_split_matches_model(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r.f for r in df.select(split_fields("v").alias("f")).collect()]
    assert got == [java_split(v) for v in lines]


@SETTINGS
@given(st.lists(st.text(alphabet="省市自治区广东北京 a", max_size=12), min_size=1, max_size=20))
def test_region_is_model_prefix_and_idempotent(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    rows = df.select("a", extract_region("a").alias("r"), extract_region(extract_region("a")).alias("rr")).collect()
    for r in rows:
        assert r.r == region_model(r.a)
        assert r.a.startswith(r.r)
        assert r.rr == r.r


AMOUNT = st.one_of(
    st.integers(min_value=-(10**12), max_value=10**12).map(str),
    st.sampled_from(["", "1.5", "N/A", " 3", "+4", "007", "１２", "1e3"]),
)
PROVINCE = st.sampled_from(["广东省", "北京市", "广东省 ", "　北京市", "广西壮族自治区"])


@SETTINGS
@given(st.lists(st.tuples(PROVINCE, AMOUNT), min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_totals_conserve_valid_amounts_whatever_the_partitioning(spark, rows, partitions):
    lines = [f"p,{prov},c,t,{amt},m,d,s,x" for prov, amt in rows]
    expected: dict[str, int] = {}
    for prov, amt in rows:
        body = amt[1:] if amt[:1] in "+-" else amt
        if body and body.isascii() and body.isdigit():
            expected[prov] = expected.get(prov, 0) + int(amt)
    df = line_frame(spark, "estate", lines).repartition(partitions)
    got = {r.province: r.total for r in totals_of(clean_lines(df, ESTATE)).collect()}
    assert got == expected
    reordered = line_frame(spark, "estate", list(reversed(lines))).orderBy(F.rand(7))
    assert {r.province: r.total for r in totals_of(clean_lines(reordered, ESTATE)).collect()} == expected


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["bank", "estate", "network"]), st.text(alphabet="广东北京 \t省市ab", min_size=1, max_size=6)), min_size=1, max_size=60, unique=True),
    st.integers(min_value=1, max_value=9),
)
def test_number_rows_matches_sorted_model(spark, rows, partitions):
    from regionledger.operators import number_rows

    df = spark.createDataFrame(rows, "source string, province string").repartition(partitions)
    got = {(r.source, r.province): r.line_no for r in number_rows(df, ["province"], within=["source"]).collect()}
    expected = {}
    for source in {s for s, _ in rows}:
        keys = sorted((p for s, p in rows if s == source), key=lambda p: p.encode("utf-8"))
        expected.update({(source, p): i + 1 for i, p in enumerate(keys)})
    assert got == expected


REVENUE_LINE = st.one_of(
    st.tuples(st.sampled_from(["广东省", " 广东省", "北京市\t", "　上海市"]), st.integers(0, 10**6)).map(
        lambda t: f"{t[0]},{t[1] / 100}"
    ),
    st.just(""),
)
