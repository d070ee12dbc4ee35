"""A small hand-made delivery with one row per rule, and its expected results.

All rows are made up for the tests.  Field 0 of a fact line names the case.
"""

from __future__ import annotations

import datetime as dt

BANK_LINES = [
    "keep,,,x,150000000,,,,,,,,,,,,,,,,,广东省,z",
    "keep-same-key,,,x,49999999,,,,,,,,,,,,,,,,,广东省,z",
    "keep-trailing-commas,,,x,1200000000,,,,,,,,,,,,,,,,,北京市,z,,",
    "keep-negative,,,x,-1999999,,,,,,,,,,,,,,,,,广西壮族自治区,z",
    "keep-signed-large,,,x,+1000000000000000,,,,,,,,,,,,,,,,,香港特别行政区,z",
    "drop-empty-field-3,,,,500000000,,,,,,,,,,,,,,,,,广东省,z",
    "drop-empty-province,,,x,500000000,,,,,,,,,,,,,,,,,,z",
    "drop-empty-last,,,x,500000000,,,,,,,,,,,,,,,,,广东省,",
    'drop-quoted-comma,,,x,500000000,,,,,,,,,,,,,,,,,广东省,"y,z"',
]

ESTATE_LINES = [
    "keep,广东省,,,300000000,,,,z",
    "keep-same-key,广东省,,,25000000,,,,z",
    "keep-truncates-to-zero,北京市,,,999999,,,,z",
    "keep-leading-zeros,广西壮族自治区,,,007000000,,,,z",
    "keep,香港特别行政区,,,50000000,,,,z",
    "drop-empty-amount,广东省,,,,,,,z",
    "drop-empty-province,,,,500000000,,,,z",
    "drop-short,广东省,,,500000000,z",
]

SHOP_LINES = [
    "keep-province,,,广东省深圳市南山区,,,,12000000,,z",
    "keep-same-key,,,广东省广州市,,,,3456789,,z",
    "keep-municipality,,,北京市朝阳区,,,,100000000,,z",
    "keep-autonomous,,,广西壮族自治区南宁市省道101,,,,2000000,,z",
    "keep-no-marker,,,香港特别行政区,,,,1000000,,z",
    "drop-empty-address,,,,,,,500000000,,z",
    "drop-empty-amount,,,北京市朝阳区,,,,,,z",
]

# A duplicate key, a padded key, a lossy double, an extra field, a
# revenue-only province and a line after the first empty line.
REVENUE_LINES = [
    "广东省,1.00",
    " 北京市 ,5430.5",
    "广西壮族自治区,1.13",
    "香港特别行政区,10,ignored",
    "西藏自治区,185.75",
    "广东省,11320.25",
    "",
    "北京市,9",
]

EXPECTED_TOTALS = {
    ("bank", "北京市"): 1200000000,
    ("bank", "广东省"): 199999999,
    ("bank", "广西壮族自治区"): -1999999,
    ("bank", "香港特别行政区"): 1000000000000000,
    ("estate", "北京市"): 999999,
    ("estate", "广东省"): 325000000,
    ("estate", "广西壮族自治区"): 7000000,
    ("estate", "香港特别行政区"): 50000000,
    ("network", "北京市"): 100000000,
    ("network", "广东省"): 15456789,
    ("network", "广西壮族自治区"): 2000000,
    ("network", "香港特别行政区"): 1000000,
}

EXPECTED_REPORT_TEXT = [
    "北京市,5430.5,12.0,0.0,1.0",
    "广东省,11320.25,1.99,3.25,0.15",
    "广西壮族自治区,1.12,-0.01,0.07,0.02",
    "香港特别行政区,10.0,1.0E7,0.5,0.01",
]

FILE_NAMES = {
    "bank": "bank_loans_2017_000001.csv",
    "estate": "estate_invest_2017_000001.csv",
    "network": "eshop_orders_2017_000001.csv",
}
FACT_LINES = {"bank": BANK_LINES, "estate": ESTATE_LINES, "network": SHOP_LINES}
LANDED = dt.datetime(2017, 6, 1, 12, 0, 0)


def line_frame(spark, source: str, lines: list[str] | None = None, file_name: str | None = None):
    rows = [(file_name or FILE_NAMES[source], v, LANDED) for v in (lines if lines is not None else FACT_LINES[source])]
    return spark.createDataFrame(rows, "file_name string, value string, landed_at timestamp")


def revenue_frame(spark, lines: list[str] | None = None, file_name: str = "fiscal_revenue_2017.csv"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(lines if lines is not None else REVENUE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


def write_landing(folder: str) -> None:
    """Write the delivery as files, plus entries that must be skipped."""
    import os

    os.makedirs(folder, exist_ok=True)
    for source, name in FILE_NAMES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in FACT_LINES[source]))
    with open(os.path.join(folder, "fiscal_revenue_2017.csv"), "w", encoding="utf-8") as fh:
        fh.write("\ufeff" + "".join(line + "\n" for line in REVENUE_LINES))
    for skipped in ("_SUCCESS", "eshop_orders_2017_099999.csv.tmp"):
        open(os.path.join(folder, skipped), "w").close()
    with open(os.path.join(folder, ".upload_lock"), "w") as fh:
        fh.write("lock")
    os.makedirs(os.path.join(folder, "archive"), exist_ok=True)
