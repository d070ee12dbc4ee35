"""Currency and late-delivery audits on rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

from regionledger.plans.audits import currency_mix_of, late_deliveries_of


def loan(currency: str, amount: str, province: str) -> str:
    return ",".join(["id", "b", "br", "HT1", amount, currency] + [""] * 15 + [province, "2017-01-01"])


def test_currency_mix_splits_summed_rows_by_currency(spark):
    rows = [loan("CNY", "100", "广东省"), loan("USD", "7", "广东省"), loan("USD", "3", "广东省"), loan("USD", "x", "广东省")]
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    got = sorted(tuple(r) for r in currency_mix_of(df).collect())
    assert got == [("广东省", "CNY", 1, 100), ("广东省", "USD", 2, 10)]


def test_late_deliveries_keep_only_files_after_the_year(spark):
    on_time = dt.datetime(2017, 12, 31, 23, 59, 59)
    late = dt.datetime(2018, 1, 1, 0, 0, 0)
    rows = [
        ("estate_invest_2017_000001.csv", "p,北京市,c,t,5,m,d,s,x", on_time),
        ("estate_invest_2017_000002.csv", "p,北京市,c,t,6,m,d,s,x", late),
        ("estate_invest_2017_000002.csv", "p,北京市,c,t,6,m,d,s,x", late),
        ("estate_invest_2017_000002.csv", "p,北京市,c,t,bad,m,d,s,x", late),
    ]
    df = spark.createDataFrame(rows, "file_name string, value string, landed_at timestamp")
    got = [tuple(r) for r in late_deliveries_of({"estate": df}).collect()]
    assert got == [("estate", "estate_invest_2017_000002.csv", late, "北京市", 2, 12)]


def test_key_variants_flags_keys_that_padding_alone_keeps_out(spark):
    from regionledger.plans.audits import key_variants_of

    totals = spark.createDataFrame(
        [("bank", "广东省", 1), ("bank", " 广东省\t", 2), ("bank", "　北京市", 3), ("estate", "广东", 4)],
        "source string, province string, total long",
    )
    lookup = spark.createDataFrame([("广东省", 10), ("北京市", 20)], "province string, revenue_base long")
    got = sorted(tuple(r) for r in key_variants_of(totals, lookup).collect())
    assert got == [
        ("bank", " 广东省\t", 2, "广东省", True),
        ("bank", "　北京市", 3, "北京市", True),
        ("estate", "广东", 4, "广东", False),
    ]
