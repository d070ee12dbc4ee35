"""The whole chain in one call: landed raw files to the written report.

``run_regional_report`` lands the data files of a landing directory in a raw
zone, cleans and totals each fact dataset, quarantines dropped lines and
invalid amounts, lists incomplete provinces and writes the report, all under
one output root:

``raw/<dataset>/``, ``manifest/``, ``lines/<source>/outcome=summed/`` and
``lines/<source>/outcome=bad_amount/`` (the cleaned ``province,amount`` rows,
split by amount validity; the second is the amount quarantine),
``lines/<source>/outcome=rejected/`` (dropped lines, verbatim),
``totals/<source>/``, ``gaps/``, ``report/``.  All three outcomes of a source
come from one scan of its raw lines.

Each stage reads what the previous stage wrote, so a lost executor never
forces a recomputation from the raw files, and a rerun on the same input
replaces every folder with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.operators import LineLayout
from regionledger.plans.report import run_merge
from regionledger.plans.totals import run_clean_and_totals
from regionledger.plans.workspace import job_folder, run_folder, run_per_source
from regionledger.sources.landing import file_manifest, run_ingest
from regionledger.sources.revenue import REVENUE_FILE_2017, revenue_lookup
from regionledger.sources.tables import LISTING_TABLE, read_table
from regionledger.sources.text import plain_name, read_own_text, refuse_overlap


def read_landed_lines(spark: SparkSession, folder: str, landed: DataFrame) -> DataFrame:
    """``file_name, value``: every line of the files in a raw dataset folder that ``landed`` names.

    Files of earlier runs, withdrawn since, may still lie there and are not read. Without landed files there are no
    lines, and the folder need not exist.
    """
    if landed.isEmpty():
        return spark.range(0).select(F.lit("").alias("file_name"), F.lit("").alias("value"))
    lines = read_own_text(spark, folder).select(plain_name(F.col("_metadata.file_name")).alias("file_name"), "value")
    return lines.join(landed.select("file_name"), "file_name", "left_semi")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` of small files, lines numbered from 1.

    Each file is read whole (one row per file), so this is only for files
    small enough to broadcast, such as the revenue lookup.  Lines end at line
    feeds only, and a final one does not start another line.
    """
    whole = spark.read.text(path, wholetext=True).select(
        plain_name(F.col("_metadata.file_name")).alias("file_name"), F.col("value").alias("content")
    )
    ends_with_newline = whole.content.endswith("\n")
    body = F.when(ends_with_newline, F.expr("substring(content, 1, length(content) - 1)")).otherwise(F.col("content"))
    lines = whole.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"))
    return lines.select(
        "file_name",
        (F.col("pos") + F.lit(1)).cast("int").alias("line_no"),
        "value",
    )


def run_regional_report(
    spark: SparkSession, landing_dir: str, out_root: str, revenue_file: str = REVENUE_FILE_2017
) -> DataFrame:
    """Land, clean, total and merge the files of ``landing_dir`` under ``out_root``.

    Refuses an output root that contains the landing directory or lies inside
    it.  Returns the report rows as written.
    """
    refuse_overlap([out_root], [landing_dir])
    raw = f"{out_root}/raw"
    manifest = run_ingest(spark, landing_dir, raw, f"{out_root}/manifest")

    def clean_and_total(layout: LineLayout) -> DataFrame:
        landed = manifest.where(F.col("dataset") == layout.source)
        lines = read_landed_lines(spark, f"{raw}/{layout.source}", landed)
        return run_clean_and_totals(spark, lines, layout, out_root)

    run_per_source(clean_and_total)
    revenue_lines = read_numbered_lines(spark, f"{raw}/revenue/{revenue_file}")
    lookup = revenue_lookup(revenue_lines, revenue_file)
    return run_merge(spark, out_root, lookup, out_root)


def file_manifest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files of the landing listing, numbered in file-name order."""
    return file_manifest(read_table(spark, tables_dir, LISTING_TABLE))


def ingest_into(spark: SparkSession, landing_dir: str, listing: DataFrame | None = None) -> DataFrame:
    """Land the files of ``landing_dir`` in a new raw zone, none shorter than listed; the landed-file manifest."""
    root = run_folder(spark, "ingest_landing")
    refuse_overlap([root], [landing_dir])
    return run_ingest(spark, landing_dir, f"{root}/raw", f"{root}/manifest", listing)


def regional_report_from(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """The whole chain over ``landing_dir``, replacing what its last run wrote to ``out``."""
    return run_regional_report(spark, landing_dir, out or job_folder(spark, "regional_report", landing_dir))
