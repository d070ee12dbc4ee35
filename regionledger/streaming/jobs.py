"""Streaming versions of ingest, clean, totals and the report.

Each ``start_*`` function starts a query over a landing directory that takes
new files every ``every`` (a processing-time trigger) and returns the running
query.  Each ``run_*`` function runs the same query once over the files
present (an available-now trigger), waits and returns the resulting table;
run it again later, or after a crash, with the same output root and it
continues with the files that landed in the meantime.  Files already
committed are never processed twice.

* ingest: each new data file is copied under ``raw/<dataset>/`` and appended
  to the manifest.
* clean: kept rows are appended to ``cleaned`` and dropped lines to
  ``rejects``, one folder per batch.
* totals: invalid amounts are appended to ``quarantine``; the running totals
  per (source, province) are a snapshot rewritten after each batch from the
  previous snapshot plus the batch's partial sums.
* report: like totals, plus a report snapshot in which the rows of every
  province touched by the batch are replaced (or added once it is complete).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionledger.functions import exact_sum, is_valid_amount
from regionledger.operators import LAYOUTS, clean_lines, rejected_lines
from regionledger.plans.report import REPORT_COLUMNS, REPORT_SCHEMA, complete_report
from regionledger.plans.totals import totals_as_long
from regionledger.sources.landing import MANIFEST_SCHEMA, described_files, land_files
from regionledger.streaming.common import (
    FILES_PER_BATCH,
    MAX_FILE_AGE,
    batch_folder,
    fact_line_stream,
    kept_in_memory,
    read_batches,
    read_snapshot,
    run_until_drained,
    write_snapshot,
)

CLEANED_SCHEMA = "source string, file_name string, province string, amount string"
REJECTS_SCHEMA = "source string, file_name string, value string, n_fields int, reason string"
QUARANTINE_SCHEMA = "source string, file_name string, province string, amount string"
TOTALS_SCHEMA = "source string, province string, total decimal(38,0)"
# Fixed schema of Spark's binary-file source; the content column is never read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _start(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str, every: str | None
) -> StreamingQuery:
    """Start the query: a micro-batch every ``every`` (e.g. ``"1 minute"``), or once over what is there."""
    writer = stream.writeStream.queryName(name).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _kept_and_rejected(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept, rejected = [], []
    for layout in LAYOUTS:
        lines = batch.where(F.col("source") == F.lit(layout.source))
        kept.append(
            clean_lines(lines, layout, keep=("file_name",)).select(
                F.lit(layout.source).alias("source"), "file_name", "province", "amount"
            )
        )
        rejected.append(rejected_lines(lines, layout))
    return reduce(DataFrame.unionByName, kept), reduce(DataFrame.unionByName, rejected)


# --- ingest -----------------------------------------------------------------


def start_ingest_stream(
    spark: SparkSession, landing_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH, every: str | None = "1 minute"
) -> StreamingQuery:
    """Land each new data file of ``landing_dir`` under ``out_root/raw`` and append it to the manifest."""
    raw, manifest = f"{out_root}/raw", f"{out_root}/manifest"
    listed = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing_dir)
        .select("path", "length", "modificationTime")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        land_files(described_files(batch), raw).write.mode("overwrite").parquet(batch_folder(manifest, batch_id))

    return _start(listed, sink, f"{out_root}/_checkpoint", "ingest_stream", every)


def run_ingest_stream(spark: SparkSession, landing_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Land the data files not landed yet, then return the manifest so far."""
    run_until_drained(start_ingest_stream(spark, landing_dir, out_root, files_per_batch, every=None))
    return read_batches(spark, f"{out_root}/manifest", MANIFEST_SCHEMA)


# --- clean ------------------------------------------------------------------


def start_clean_stream(
    spark: SparkSession, landing_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH, every: str | None = "1 minute"
) -> StreamingQuery:
    """Append kept rows of new files to ``out_root/cleaned`` and dropped lines to ``out_root/rejects``."""
    cleaned, rejects = f"{out_root}/cleaned", f"{out_root}/rejects"

    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept_in_memory(batch):
            kept, rejected = _kept_and_rejected(batch)
            kept.write.mode("overwrite").parquet(batch_folder(cleaned, batch_id))
            rejected.write.mode("overwrite").parquet(batch_folder(rejects, batch_id))

    stream = fact_line_stream(spark, landing_dir, files_per_batch)
    return _start(stream, sink, f"{out_root}/_checkpoint", "clean_stream", every)


def run_clean_stream(spark: SparkSession, landing_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Clean the files not processed yet, then return all cleaned rows so far."""
    run_until_drained(start_clean_stream(spark, landing_dir, out_root, files_per_batch, every=None))
    return read_batches(spark, f"{out_root}/cleaned", CLEANED_SCHEMA)


# --- totals -----------------------------------------------------------------


def _batch_sums(kept: DataFrame) -> DataFrame:
    valid = kept.where(is_valid_amount("amount"))
    return valid.groupBy("source", "province").agg(exact_sum(F.col("amount").try_cast("long")).alias("total"))


def _merge_totals(previous: DataFrame, batch_sums: DataFrame) -> DataFrame:
    merged = previous.unionByName(batch_sums).groupBy("source", "province").agg(F.sum("total").alias("total"))
    return merged.select("source", "province", F.col("total").cast("decimal(38,0)").alias("total"))


def _update_totals(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> DataFrame:
    """Quarantine the batch's invalid amounts and write totals snapshot ``batch_id``."""
    totals, quarantine = f"{out_root}/totals", f"{out_root}/quarantine"
    kept, _ = _kept_and_rejected(batch)
    kept.where(~is_valid_amount("amount")).write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
    previous = read_snapshot(spark, totals, TOTALS_SCHEMA, before=batch_id)
    sums = _batch_sums(kept)
    write_snapshot(_merge_totals(previous, sums), totals, batch_id)
    return sums


def start_totals_stream(
    spark: SparkSession, landing_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH, every: str | None = "1 minute"
) -> StreamingQuery:
    """Keep running per-(source, province) totals under ``out_root/totals`` as files land."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept_in_memory(batch):
            _update_totals(spark, batch, batch_id, out_root)

    stream = fact_line_stream(spark, landing_dir, files_per_batch)
    return _start(stream, sink, f"{out_root}/_checkpoint", "totals_stream", every)


def run_totals_stream(spark: SparkSession, landing_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Add the files not processed yet to the running totals, then return the totals."""
    run_until_drained(start_totals_stream(spark, landing_dir, out_root, files_per_batch, every=None))
    return read_running_totals(spark, out_root)


def read_running_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest running totals of a totals or report stream (``source, province, total``)."""
    return totals_as_long(read_snapshot(spark, f"{out_root}/totals", TOTALS_SCHEMA))


# --- report -----------------------------------------------------------------


def start_report_stream(
    spark: SparkSession,
    landing_dir: str,
    lookup: DataFrame,
    out_root: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Keep the report table under ``out_root/report`` current as files land.

    ``lookup`` is the fixed revenue lookup (``province, revenue_base``).
    """
    report = f"{out_root}/report"
    revenue = lookup.select("province", "revenue_base").checkpoint(eager=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept_in_memory(batch):
            sums = _update_totals(spark, batch, batch_id, out_root)
            totals = totals_as_long(read_snapshot(spark, f"{out_root}/totals", TOTALS_SCHEMA, before=batch_id + 1))
            touched = sums.select("province").distinct()
            touched_totals = totals.join(touched, "province", "left_semi")
            fresh = complete_report(touched_totals, revenue)
            previous = read_snapshot(spark, report, REPORT_SCHEMA, before=batch_id)
            upserted = previous.join(touched, "province", "left_anti").unionByName(fresh.select(*REPORT_COLUMNS))
            write_snapshot(upserted, report, batch_id)

    stream = fact_line_stream(spark, landing_dir, files_per_batch)
    return _start(stream, sink, f"{out_root}/_checkpoint", "report_refresh", every)


def run_report_stream(
    spark: SparkSession, landing_dir: str, lookup: DataFrame, out_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Bring the report table up to date with the files landed so far; its rows."""
    run_until_drained(start_report_stream(spark, landing_dir, lookup, out_root, files_per_batch, every=None))
    return read_report_table(spark, out_root)


def read_report_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest report table of a report stream."""
    return read_snapshot(spark, f"{out_root}/report", REPORT_SCHEMA)


# --- reading the side tables -------------------------------------------------


def read_stream_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines the clean stream dropped, with the first rule each breaks."""
    return read_batches(spark, f"{out_root}/rejects", REJECTS_SCHEMA)


def read_stream_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Kept rows whose amount is invalid, set aside by the totals and report streams."""
    return read_batches(spark, f"{out_root}/quarantine", QUARANTINE_SCHEMA)
