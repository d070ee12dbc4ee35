"""Clean jobs and the line-level audits built on them.

The clean jobs keep well-formed fact lines and reduce each to its province
and raw amount text; everything they drop or cannot total is accounted for by
the audits here, so every raw line ends up in exactly one place.  All of it is
narrow work (scan, split, filter) except the profiles, which aggregate
partially before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.functions import field_at, is_valid_amount, join_record
from regionledger.operators import (
    BANK,
    ESTATE,
    LAYOUTS,
    NETWORK,
    LineLayout,
    clean_lines,
    province_of,
    rejected_lines,
    union_sources,
    well_formed,
    with_fields,
)
from regionledger.functions.region import extract_region
from regionledger.plans.workspace import job_folder
from regionledger.sources.tables import read_all_lines, read_lines
from regionledger.sources.text import read_own_text, read_records, write_records

CLEANED_COLUMNS = ["province", "amount"]


def run_clean(spark: SparkSession, lines: DataFrame, layout: LineLayout, out: str) -> DataFrame:
    """Write the kept lines of one source as ``province,amount`` text to ``out``.

    Replaces earlier output at ``out``; returns the written rows.
    """
    write_records(clean_lines(lines, layout), out, CLEANED_COLUMNS)
    return read_records(spark, out, CLEANED_COLUMNS)


# Where each raw line ends up: kept with a valid amount (summed by the totals),
# kept with an invalid amount (the amount quarantine), or dropped by cleaning.
SUMMED, BAD_AMOUNT, REJECTED = "summed", "bad_amount", "rejected"


def run_clean_outcomes(spark: SparkSession, lines: DataFrame, layout: LineLayout, out: str) -> DataFrame:
    """Clean one source in a single scan, writing every line under its outcome.

    Kept lines go to ``out/outcome=summed`` or ``out/outcome=bad_amount`` as
    ``province,amount`` text (together: the cleaned dataset); dropped lines go
    verbatim to ``out/outcome=rejected``.  ``out`` is replaced.  One pass over
    the raw lines serves the cleaned rows and both quarantines.  Returns the
    kept rows as written.
    """
    split = with_fields(lines.select("value"))
    kept = well_formed(layout)
    amount = field_at("fields", layout.amount)
    text = F.when(kept, join_record(province_of(layout), amount)).otherwise(F.col("value"))
    outcome = (
        F.when(~kept, F.lit(REJECTED)).when(is_valid_amount(amount), F.lit(SUMMED)).otherwise(F.lit(BAD_AMOUNT))
    )
    split.select(text.alias("value"), outcome.alias("outcome")).write.mode("overwrite").partitionBy("outcome").text(out)
    return read_cleaned_outcomes(spark, out, SUMMED, BAD_AMOUNT)


def read_outcome(spark: SparkSession, out: str, *outcomes: str) -> DataFrame:
    """``value`` lines of the given outcomes of :func:`run_clean_outcomes`."""
    lines = read_own_text(spark, out)
    if "outcome" not in lines.columns:  # no line had any outcome, so there is no folder for one
        return lines.select("value").limit(0)
    return lines.where(F.col("outcome").isin(*outcomes)).select("value")


def read_cleaned_outcomes(spark: SparkSession, out: str, *outcomes: str) -> DataFrame:
    """``province, amount`` rows of kept outcomes of :func:`run_clean_outcomes`."""
    parts = F.split(F.col("value"), ",", 2)
    return read_outcome(spark, out, *outcomes).select(F.get(parts, 0).alias("province"), F.get(parts, 1).alias("amount"))


def _clean_job(spark: SparkSession, tables_dir: str, layout: LineLayout, job: str, out: str | None) -> DataFrame:
    lines = read_lines(spark, tables_dir, layout.source)
    return run_clean(spark, lines, layout, out or job_folder(spark, job, tables_dir))


def bank_clean(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned loan dataset: 23-field lines with a contract number and province."""
    return _clean_job(spark, tables_dir, BANK, "bank_clean", out)


def estate_clean(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned real-estate dataset: 9-field lines with province and investment."""
    return _clean_job(spark, tables_dir, ESTATE, "estate_clean", out)


def network_clean(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned shop dataset: 10-field lines, address cut to its province-level key."""
    return _clean_job(spark, tables_dir, NETWORK, "network_clean", out)


# Loan cleaning that requires the amount (field 4) instead of the contract
# number (field 3), so usable lines with an empty contract number are kept.
BANK_BY_AMOUNT = BANK.with_required(4, 21)


def bank_clean_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned loans requiring the amount field rather than the contract number."""
    return clean_lines(read_lines(spark, tables_dir, "bank"), BANK_BY_AMOUNT)


def split_lines(lines: dict[str, DataFrame]) -> DataFrame:
    """``source, file_name, value, fields, n_fields`` for every raw fact line."""
    parts = {source: with_fields(df.select("file_name", "value")) for source, df in lines.items()}
    return union_sources(parts)


def split_fields_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw fact line with its comma-separated fields."""
    return split_lines(read_all_lines(spark, tables_dir))


def field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and files per (source, field count), flagged when the count is the layout's."""
    split = split_lines(read_all_lines(spark, tables_dir))
    per_file = split.groupBy("source", "n_fields", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    profile = per_file.groupBy("source", "n_fields").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files")
    )
    expected = F.lit(False)
    for layout in LAYOUTS:
        expected = F.when(F.col("source") == F.lit(layout.source), F.col("n_fields") == F.lit(layout.arity)).otherwise(
            expected
        )
    return profile.select("source", "n_fields", "lines", "files", expected.alias("expected"))


def all_rejects(lines: dict[str, DataFrame]) -> DataFrame:
    """Every dropped line of all sources with the first rule it breaks."""
    layouts = {layout.source: layout for layout in LAYOUTS}
    parts = [rejected_lines(df, layouts[source]) for source, df in lines.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clean_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of raw fact lines the clean jobs drop, with the reason."""
    return all_rejects(read_all_lines(spark, tables_dir))


def kept_rows(lines: dict[str, DataFrame]) -> DataFrame:
    """``source, file_name, landed_at, province, amount`` of every kept line."""
    layouts = {layout.source: layout for layout in LAYOUTS}
    parts = {source: clean_lines(df, layouts[source], keep=("file_name", "landed_at")) for source, df in lines.items()}
    return union_sources(parts)


def amount_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept fact rows whose amount is not a valid integer (header lines included)."""
    kept = kept_rows(read_all_lines(spark, tables_dir))
    return kept.where(~is_valid_amount("amount")).select("source", "file_name", "province", "amount")


def clean_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed fact table: every kept row with a valid amount, as BIGINT."""
    kept = kept_rows(read_all_lines(spark, tables_dir))
    return kept.where(is_valid_amount("amount")).select(
        "source", "file_name", "landed_at", "province", F.col("amount").try_cast("long").alias("amount")
    )


def file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, kept, rejected, invalid amounts and summed rows."""
    layouts = {layout.source: layout for layout in LAYOUTS}
    parts = []
    for source, df in read_all_lines(spark, tables_dir).items():
        layout = layouts[source]
        split = with_fields(df.select("file_name", "landed_at", "value"))
        kept = well_formed(layout)
        amount = F.get(F.col("fields"), layout.amount)
        bad = kept & ~is_valid_amount(amount)
        parts.append(
            split.select(
                F.lit(source).alias("source"),
                "file_name",
                "landed_at",
                kept.cast("long").alias("kept"),
                bad.cast("long").alias("bad_amount"),
            )
        )
    flags = parts[0]
    for part in parts[1:]:
        flags = flags.unionByName(part)
    per_file = flags.groupBy("source", "file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("kept").alias("kept"),
        F.sum("bad_amount").alias("bad_amount"),
    )
    return per_file.select(
        "source",
        "file_name",
        "landed_at",
        "lines",
        "kept",
        (F.col("lines") - F.col("kept")).alias("rejected"),
        "bad_amount",
        (F.col("kept") - F.col("bad_amount")).alias("summed"),
    )


def address_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct kept shop address with its province-level key and row count."""
    split = with_fields(read_lines(spark, tables_dir, "network").select("value"))
    kept = split.where(well_formed(NETWORK)).select(F.get(F.col("fields"), NETWORK.key).alias("address"))
    counted = kept.groupBy("address").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("address", extract_region("address").alias("region"), "rows")
