"""Audits of what the totals add up, for the people who read the report.

The totals sum every valid amount as yuan, whatever its currency and however
late its file arrived.  These jobs show how much of each total comes from
loans in another currency and from files delivered after the report year, so
a reader can judge the report without re-running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.functions import field_at, is_valid_amount, strip_padding
from regionledger.operators import (
    BANK,
    LAYOUTS,
    clean_lines,
    province_of,
    sum_by_key,
    union_sources,
    well_formed,
    with_fields,
)
from regionledger.plans.totals import source_totals
from regionledger.sources.revenue import revenue_lookup
from regionledger.sources.tables import REVENUE_TABLE, read_all_lines, read_lines, read_table

# Position of the currency code in a loan line.
LOAN_CURRENCY = 5


def currency_mix_of(loan_lines: DataFrame) -> DataFrame:
    """``province, currency, rows, total``: summed loan rows split by currency."""
    split = with_fields(loan_lines.select("value")).where(well_formed(BANK))
    kept = split.select(
        province_of(BANK).alias("province"),
        field_at("fields", LOAN_CURRENCY).alias("currency"),
        field_at("fields", BANK.amount).alias("amount"),
    )
    valid = kept.where(is_valid_amount("amount")).select(
        "province", "currency", F.col("amount").try_cast("long").alias("amount")
    )
    return sum_by_key(valid, ["province", "currency"], "amount", rows="rows")


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows and amounts per province and currency, as the bank totals sum them."""
    return currency_mix_of(read_lines(spark, tables_dir, "bank"))


def late_deliveries_of(lines: dict[str, DataFrame], report_year: int = 2017) -> DataFrame:
    """``source, file_name, landed_at, province, rows, total`` of files landed after ``report_year``.

    Only kept rows with a valid amount count, exactly the rows the totals add.
    The year ends at midnight UTC.
    """
    cutoff = F.make_timestamp(
        F.lit(report_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    layouts = {layout.source: layout for layout in LAYOUTS}
    late = {
        source: clean_lines(df.where(F.col("landed_at") >= cutoff), layouts[source], keep=("file_name", "landed_at"))
        for source, df in lines.items()
    }
    kept = union_sources(late)
    valid = kept.where(is_valid_amount("amount")).select(
        "source", "file_name", "landed_at", "province", F.col("amount").try_cast("long").alias("amount")
    )
    return sum_by_key(valid, ["source", "file_name", "landed_at", "province"], "amount", rows="rows")


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What files delivered after 2017 add to each province's totals."""
    return late_deliveries_of(read_all_lines(spark, tables_dir))


def key_variants_of(long_totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """``source, province, total, normalized, recoverable`` for totals keys that are not revenue provinces.

    ``normalized`` is the key without padding at either end;
    ``recoverable`` tells whether that form is a revenue province, i.e.
    whether padding alone keeps the amount out of the report.
    """
    provinces = lookup.select("province").distinct()
    unmatched = long_totals.join(provinces, "province", "left_anti")
    keyed = unmatched.select("source", "province", "total", strip_padding("province").alias("normalized"))
    matches = provinces.select(F.col("province").alias("normalized"), F.lit(True).alias("recoverable"))
    joined = keyed.join(matches, "normalized", "left")
    return joined.select(
        "source", "province", "total", "normalized", F.coalesce("recoverable", F.lit(False)).alias("recoverable")
    )


def key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals keys that miss the revenue lookup, with the amount each carries and whether trimming recovers it."""
    lookup = revenue_lookup(read_table(spark, tables_dir, REVENUE_TABLE))
    return key_variants_of(source_totals(spark, tables_dir), lookup)
