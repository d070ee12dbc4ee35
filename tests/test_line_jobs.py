"""Jobs over the raw lines against rows written out by hand, on the made-up delivery."""

from __future__ import annotations

import pytest
from delivery_rows import FILE_NAMES, LANDED, line_frame

from regionledger.plans import clean

#: A kept loan line whose amount is no integer, made up for the test.
BAD_AMOUNT = "keep-bad-amount,,,x,1.5,,,,,,,,,,,,,,,,,北京市,z"
SECOND_FILE = "bank_loans_2017_000002.csv"
TABLES = {"bank": "loan_lines", "estate": "estate_lines", "network": "shop_lines"}


@pytest.fixture()
def tables_dir(spark, scratch) -> str:
    for source, table in TABLES.items():
        lines = line_frame(spark, source)
        if source == "bank":
            lines = lines.union(line_frame(spark, source, [BAD_AMOUNT], SECOND_FILE))
        lines.write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def rows_of(table, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in table.select(*columns).collect())


def test_field_counts(spark, tables_dir):
    got = rows_of(clean.field_counts(spark, tables_dir), "source", "n_fields", "lines", "files", "expected")
    assert got == [
        ("bank", 22, 1, 1, False),
        ("bank", 23, 8, 2, True),
        ("bank", 24, 1, 1, False),
        ("estate", 6, 1, 1, False),
        ("estate", 9, 7, 1, True),
        ("network", 10, 7, 1, True),
    ]


def test_file_quality(spark, tables_dir):
    columns = ("source", "file_name", "landed_at", "lines", "kept", "rejected", "bad_amount", "summed")
    assert rows_of(clean.file_quality(spark, tables_dir), *columns) == [
        ("bank", FILE_NAMES["bank"], LANDED, 9, 5, 4, 0, 5),
        ("bank", SECOND_FILE, LANDED, 1, 1, 0, 1, 0),
        ("estate", FILE_NAMES["estate"], LANDED, 8, 5, 3, 0, 5),
        ("network", FILE_NAMES["network"], LANDED, 7, 5, 2, 0, 5),
    ]


def test_clean_facts(spark, tables_dir):
    assert rows_of(clean.clean_facts(spark, tables_dir), "source", "province", "amount") == [
        ("bank", "北京市", 1200000000),
        ("bank", "广东省", 49999999),
        ("bank", "广东省", 150000000),
        ("bank", "广西壮族自治区", -1999999),
        ("bank", "香港特别行政区", 1000000000000000),
        ("estate", "北京市", 999999),
        ("estate", "广东省", 25000000),
        ("estate", "广东省", 300000000),
        ("estate", "广西壮族自治区", 7000000),
        ("estate", "香港特别行政区", 50000000),
        ("network", "北京市", 100000000),
        ("network", "广东省", 3456789),
        ("network", "广东省", 12000000),
        ("network", "广西壮族自治区", 2000000),
        ("network", "香港特别行政区", 1000000),
    ]


def test_loans_that_need_an_amount_but_no_contract_number(spark, tables_dir):
    assert rows_of(clean.bank_clean_by_amount(spark, tables_dir), "province", "amount") == [
        ("北京市", "1.5"),
        ("北京市", "1200000000"),
        ("广东省", "150000000"),
        ("广东省", "49999999"),
        ("广东省", "500000000"),
        ("广西壮族自治区", "-1999999"),
        ("香港特别行政区", "+1000000000000000"),
    ]


def test_address_regions(spark, tables_dir):
    assert rows_of(clean.address_regions(spark, tables_dir), "address", "region", "rows") == [
        ("北京市朝阳区", "北京市", 1),
        ("广东省广州市", "广东省", 1),
        ("广东省深圳市南山区", "广东省", 1),
        ("广西壮族自治区南宁市省道101", "广西壮族自治区", 1),
        ("香港特别行政区", "香港特别行政区", 1),
    ]
