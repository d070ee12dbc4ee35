"""Total jobs: per-province sums of the cleaned amounts, and their views.

A totals job cleans its source in one scan that files every line under its
outcome (summed, invalid amount, dropped), then sums the rows with a valid
amount per exact province string, reading them back from what it wrote.  The sum aggregates partially on every map task, so a
province holding a third of all rows costs one partial row per task.  Totals
are written as ``province,total`` lines sorted by the province's UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.functions import fits_long, is_valid_amount, join_record
from regionledger.operators import (
    LAYOUTS,
    LineLayout,
    clean_lines,
    number_rows,
    pivot_sources,
    require,
    sum_by_key,
    union_sources,
)
from regionledger.plans.clean import SUMMED, read_cleaned_outcomes, run_clean_outcomes
from regionledger.plans.workspace import job_folder, run_per_source
from regionledger.sources.tables import read_lines
from regionledger.sources.text import read_tagged, read_totals, write_records

SOURCES = tuple(layout.source for layout in LAYOUTS)
TOTAL_COLUMNS = ["province", "total"]


def totals_of(cleaned: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """``province, total``: exact sums of the valid amounts per exact province.

    ``on_invalid="drop"`` leaves rows with an invalid amount out (they belong
    in the quarantine, see :func:`invalid_amounts`); ``"error"`` fails the job
    on the first one, naming its amount and province.
    """
    if on_invalid == "error":
        cleaned = require(
            cleaned,
            is_valid_amount("amount"),
            F.concat(
                F.lit("invalid amount '"),
                F.coalesce(F.col("amount"), F.lit("")),
                F.lit("' for province "),
                F.col("province"),
            ),
        )
    elif on_invalid != "drop":
        raise ValueError(f"on_invalid must be 'drop' or 'error', not {on_invalid!r}")
    valid = cleaned.where(is_valid_amount("amount"))
    # The filter already checked the text, so a plain cast is exact here.
    return sum_by_key(valid.select("province", F.col("amount").try_cast("long").alias("amount")), "province", "amount")


def invalid_amounts(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows whose amount is not a valid integer."""
    return cleaned.where(~is_valid_amount("amount"))


def totals_as_long(totals: DataFrame) -> DataFrame:
    """Exact totals per source and province narrowed to BIGINT; a total outside its range fails the job."""
    message = F.concat(F.lit("total outside the 64-bit range for key: "), F.col("province"))
    checked = require(totals, fits_long("total"), message)
    return checked.select("source", "province", F.col("total").cast("long").alias("total"))


def run_clean_and_totals(spark: SparkSession, lines: DataFrame, layout: LineLayout, root: str) -> DataFrame:
    """Clean one source into ``root/lines/<source>``, then total it into ``root/totals/<source>``.

    One scan of the raw lines writes the kept rows split by amount validity
    and the dropped lines (see :func:`run_clean_outcomes`); the invalid-amount
    rows are the quarantine.  The totals read only the rows with a valid
    amount, from what the clean step wrote, which cuts the lineage back to the
    raw lines.  Returns the totals as written.
    """
    out = f"{root}/lines/{layout.source}"
    run_clean_outcomes(spark, lines, layout, out)
    summed = read_cleaned_outcomes(spark, out, SUMMED)
    totals_dir = f"{root}/totals/{layout.source}"
    write_records(totals_of(summed), totals_dir, TOTAL_COLUMNS, order_by=["province"])
    return read_totals(spark, totals_dir)


def all_totals(spark: SparkSession, tables_dir: str, root: str) -> dict[str, DataFrame]:
    """Run the clean and totals jobs of every source under ``root``, the sources side by side."""
    return run_per_source(
        lambda layout: run_clean_and_totals(spark, read_lines(spark, tables_dir, layout.source), layout, root)
    )


def computed_totals(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The totals of every source straight from the raw lines, as one lazy plan that writes nothing."""
    return {
        layout.source: totals_of(clean_lines(read_lines(spark, tables_dir, layout.source), layout)) for layout in LAYOUTS
    }


def _totals_job(spark: SparkSession, tables_dir: str, layout: LineLayout, out: str | None) -> DataFrame:
    root = out or job_folder(spark, f"{layout.source}_totals", tables_dir)
    return run_clean_and_totals(spark, read_lines(spark, tables_dir, layout.source), layout, root)


def bank_totals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Total loan amount per province."""
    return _totals_job(spark, tables_dir, LAYOUTS[0], out)


def estate_totals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Total real-estate investment per province."""
    return _totals_job(spark, tables_dir, LAYOUTS[1], out)


def network_totals(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Total online shopping spend per province."""
    return _totals_job(spark, tables_dir, LAYOUTS[2], out)


def tagged_totals_from(spark: SparkSession, root: str) -> DataFrame:
    """``source, province, total`` from totals text read through ``<root>/*``.

    Each line is labelled by its parent folder's name when that is a source
    label, else NULL, whatever the rest of the path holds.
    """
    tagged = read_tagged(spark, f"{root.rstrip('/')}/*", SOURCES)
    parts = F.split(F.col("value"), ",", 2)
    return tagged.select("source", F.get(parts, 0).alias("province"), F.get(parts, 1).cast("long").alias("total"))


def read_written_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals written under ``root/totals/<source>``, via one wildcard."""
    return tagged_totals_from(spark, f"{root}/totals")


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three per-province totals in one long table labelled by source."""
    return union_sources(computed_totals(spark, tables_dir))


def province_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per province with bank, estate and network totals side by side."""
    return pivot_sources(source_totals(spark, tables_dir), "province", SOURCES)


def totals_lines(totals: DataFrame) -> DataFrame:
    """``source, line_no, value``: the totals text of each source, numbered in province order."""
    rendered = totals.select("source", "province", join_record("province", "total").alias("value"))
    return number_rows(rendered, ["province"], within=["source"]).select("source", "line_no", "value")


def totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines each totals job writes, numbered per source."""
    return totals_lines(source_totals(spark, tables_dir))
