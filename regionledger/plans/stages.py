"""Each stage of the report as a job of its own, from text folders to a text folder.

One stage can be run again alone after its input was corrected.  A job replaces
the folders that it is told to write and touches no others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from regionledger.operators import LineLayout, union_sources
from regionledger.plans.clean import CLEANED_COLUMNS, run_clean
from regionledger.plans.pipeline import read_numbered_lines
from regionledger.plans.report import write_merged
from regionledger.plans.totals import TOTAL_COLUMNS, invalid_amounts, totals_of
from regionledger.sources.revenue import REVENUE_FILE_2017, revenue_lookup
from regionledger.sources.text import read_own_text, read_records, read_totals, refuse_overlap, write_records


def clean_stage(spark: SparkSession, raw_dir: str, layout: LineLayout, cleaned_dir: str) -> DataFrame:
    """Clean the raw lines in ``raw_dir`` into ``province,amount`` lines in ``cleaned_dir``."""
    refuse_overlap([cleaned_dir], [raw_dir])
    return run_clean(spark, read_own_text(spark, raw_dir), layout, cleaned_dir)


def total_stage(spark: SparkSession, cleaned_dir: str, totals_dir: str, set_aside_dir: str) -> DataFrame:
    """Total the cleaned lines in ``cleaned_dir`` per province into ``totals_dir``.

    Lines whose amount is not a valid integer go to ``set_aside_dir``.
    """
    refuse_overlap([totals_dir, set_aside_dir], [cleaned_dir])
    refuse_overlap([totals_dir], [set_aside_dir])
    cleaned = read_records(spark, cleaned_dir, CLEANED_COLUMNS)
    write_records(invalid_amounts(cleaned), set_aside_dir, CLEANED_COLUMNS)
    write_records(totals_of(cleaned), totals_dir, TOTAL_COLUMNS, order_by=["province"])
    return read_totals(spark, totals_dir)


def merge_stage(
    spark: SparkSession, totals_dirs: Mapping[str, str], revenue_path: str, out_dir: str, revenue_file: str = REVENUE_FILE_2017
) -> DataFrame:
    """Merge the totals of every source with the revenue file into ``out_dir/report``; incomplete keys go to ``out_dir/gaps``."""
    refuse_overlap([out_dir], [*totals_dirs.values(), revenue_path])
    totals = union_sources({source: read_totals(spark, folder) for source, folder in totals_dirs.items()})
    return write_merged(spark, totals, revenue_lookup(read_numbered_lines(spark, revenue_path), revenue_file), out_dir)
