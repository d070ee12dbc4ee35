"""Runs that follow another one, sources without lines, and odd file names."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regionledger.functions.amounts import base_units_from_exact_text
from regionledger.plans.clean import bank_clean
from regionledger.plans.pipeline import ingest_into, run_regional_report
from regionledger.plans.totals import bank_totals, province_measures

PROVINCE = "广东省"


def loan(amount: int) -> str:
    fields = ["x"] * 23
    fields[3], fields[4], fields[21] = "contract", str(amount), PROVINCE
    return ",".join(fields)


def estate(amount: int | str) -> str:
    return ",".join(["x", PROVINCE, "x", "x", str(amount), "x", "x", "x", "x"])


def order(amount: int) -> str:
    return ",".join(["x", "x", "x", f"{PROVINCE}深圳市", "x", "x", "x", str(amount), "x", "x"])


def deliver(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text + "\n")


DELIVERY = {
    "bank_loans_2017_000001.csv": loan(199_000_000),
    "bank_loans_2017_000002.csv": loan(900_000_000),
    "estate_invest_000001.csv": estate(300_000_000),
    "eshop_orders_000001.csv": order(400_000_000),
    "fiscal_revenue_2017.csv": f"{PROVINCE},5",
}


def test_a_withdrawn_file_no_longer_counts(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    deliver(landing, DELIVERY)
    first = run_regional_report(spark, landing, root).collect()
    assert [(r.province, r.bank) for r in first] == [(PROVINCE, 10.99)]
    os.remove(f"{landing}/bank_loans_2017_000002.csv")
    second = run_regional_report(spark, landing, root).collect()
    assert [(r.province, r.bank) for r in second] == [(PROVINCE, 1.99)]


def test_a_source_without_files_leaves_gaps_only(spark, scratch):
    landing = f"{scratch}/landing"
    deliver(landing, {name: text for name, text in DELIVERY.items() if not name.startswith("estate_invest_")})
    assert run_regional_report(spark, landing, f"{scratch}/out").collect() == []


def test_names_with_special_characters_are_landed_as_they_are(spark, scratch):
    names = ["bank_loans_省 1.csv", "bank_loans_#2.csv", "bank_loans_%41.csv"]
    deliver(f"{scratch}/landing", {name: loan(1) for name in names})
    manifest = ingest_into(spark, f"{scratch}/landing")
    assert sorted(r.file_name for r in manifest.collect()) == sorted(names)
    raw = manifest.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0] + "/raw/bank"
    assert sorted(os.listdir(raw)) == sorted(names)


def test_a_file_shorter_than_listed_is_refused(spark, scratch):
    deliver(f"{scratch}/landing", {"bank_loans_1.csv": loan(1)})
    size = os.path.getsize(f"{scratch}/landing/bank_loans_1.csv")

    def listed(n: int):
        return spark.createDataFrame([("bank_loans_1.csv", n), ("gone.csv", 5)], "entry_name string, size_bytes long")

    assert [r.size_bytes for r in ingest_into(spark, f"{scratch}/landing", listed(size - 1)).collect()] == [size]
    with pytest.raises(PySparkException, match="bank_loans_1.csv"):
        ingest_into(spark, f"{scratch}/landing", listed(size + 1))


def as_tables(spark, folder: str, files: dict[str, str]) -> str:
    """The files as line tables."""
    kinds = {"loan": "bank_loans_", "estate": "estate_invest_", "shop": "eshop_orders_", "revenue": "fiscal_revenue_"}
    for table, prefix in kinds.items():
        rows = [(name, text, 1) for name, text in files.items() if name.startswith(prefix)]
        lines = spark.createDataFrame(rows, "file_name string, value string, line_no int")
        lines.withColumn("landed_at", F.current_timestamp()).write.parquet(f"{folder}/{table}_lines.parquet")
    return folder


@pytest.fixture()
def tables(spark, data_root, scratch) -> str:
    """Tables whose loan lines are empty."""
    for name in ("loan_lines", "estate_lines", "shop_lines", "revenue_lines"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (table.limit(0) if name == "loan_lines" else table).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_a_rerun_replaces_the_output(spark, tables, data_root):
    source = f"{data_root}/sf0.001"
    first, again = bank_clean(spark, source), bank_clean(spark, source)
    assert first.inputFiles()[0].rsplit("/", 1)[0] == again.inputFiles()[0].rsplit("/", 1)[0]
    named = bank_clean(spark, source, f"{tables}/cleaned")
    assert named.inputFiles()[0].startswith(f"file://{tables}/cleaned/")


def test_side_by_side_totals_write_nothing(spark, data_root):
    plan = province_measures(spark, f"{data_root}/sf0.001")
    assert {os.path.basename(f) for f in plan.inputFiles()} == {f"{t}_lines.parquet" for t in ("loan", "estate", "shop")}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_revenue_drops_digits_and_never_rounds(spark, ansi):
    expected = {
        "1.00999999999999999999999": 100_999_999,
        "0": 0,
        "0.00000001": 1,
        "-1.13": -113_000_000,
        " 8577.13\t": 857_713_000_000,
        ".5": 50_000_000,
        "1.2.3": None,
        "": None,
    }
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(text,) for text in expected], "text string")
        found = {r.text: r.yuan for r in rows.select("text", base_units_from_exact_text(F.col("text")).alias("yuan")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert found == expected
