"""Running totals that stay right when files are delivered again, corrected or withdrawn.

Deliveries arrive as folders, ``<deliveries>/<delivery>/<file name>``.  Their
names sort in the order in which they were made, such as times or padded numbers.
A file's newest delivery counts and replaces the earlier ones entirely.  A file
``withdrawn.txt`` in a delivery lists names, one per line, of files that no
longer count.

What each delivered file adds per province, its share, is appended to a log.
Each batch subtracts the shares that its files had, adds those they have now, and
leaves all other files alone.  The order in which deliveries arrive does not
matter, nor do repeats, stops or replayed batches.

``shares/batch_id=<n>/`` is the log, ``totals/`` the running totals as snapshots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionledger.functions import exact_sum, is_valid_amount
from regionledger.operators import LAYOUTS, clean_lines
from regionledger.plans.totals import totals_as_long
from regionledger.sources.landing import dataset_of
from regionledger.sources.text import plain_name
from regionledger.streaming.common import (
    FILES_PER_BATCH,
    MAX_FILE_AGE,
    batch_folder,
    kept_in_memory,
    read_snapshot,
    run_until_drained,
    write_snapshot,
)

WITHDRAWN = "withdrawn.txt"
# A share without a province marks the delivery itself, so that a file without valid amounts replaces its share, too.
SHARES_SCHEMA = "file_name string, delivery string, source string, province string, lines long, total decimal(38,0), batch_id int"
TOTALS_SCHEMA = "source string, province string, lines long, total decimal(38,0)"


def delivered_lines(spark: SparkSession, deliveries_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming ``delivery, file_name, value`` over the files of all deliveries."""
    lines = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("lineSep", "\n")
        .load(f"{deliveries_dir}/*")
    )
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return lines.select(
        plain_name(folder).alias("delivery"), plain_name(F.col("_metadata.file_name")).alias("file_name"), "value"
    )


def shares_of(lines: DataFrame) -> DataFrame:
    """What each delivered file adds to each province's total, and a row for the delivery itself."""
    withdrawn = lines.where(F.col("file_name") == WITHDRAWN).select(F.col("value").alias("file_name"), "delivery")
    facts = lines.where(F.col("file_name") != WITHDRAWN).withColumn("source", dataset_of("file_name"))
    marks = facts.select("file_name", "delivery").unionByName(withdrawn).distinct()
    marks = marks.selectExpr("*", "string(null) source", "string(null) province", "0L lines", "decimal(0) total")
    parts = [
        clean_lines(facts.where(F.col("source") == layout.source), layout, keep=("file_name", "delivery", "source"))
        for layout in LAYOUTS
    ]
    valid = reduce(DataFrame.unionByName, parts).where(is_valid_amount("amount"))
    sums = valid.groupBy("file_name", "delivery", "source", "province").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(F.col("amount").try_cast("long")).alias("total")
    )
    return sums.unionByName(marks.withColumn("total", F.col("total").cast("decimal(38,0)")))


def newest_shares(shares: DataFrame) -> DataFrame:
    """The shares of each file's newest delivery."""
    newest = F.max("delivery").over(Window.partitionBy("file_name"))
    return shares.withColumn("_newest", newest).where("delivery = _newest").drop("_newest")


def _update(spark: SparkSession, lines: DataFrame, batch_id: int, out_root: str) -> None:
    log, totals = f"{out_root}/shares", f"{out_root}/totals"
    shares_of(lines).write.mode("overwrite").parquet(batch_folder(log, batch_id))
    logged = spark.read.schema(SHARES_SCHEMA).parquet(log)
    delivered = logged.where(F.col("batch_id") == batch_id).select("file_name").distinct()
    touched = logged.where(F.col("batch_id") <= batch_id).join(delivered, "file_name", "left_semi")
    before = newest_shares(touched.where(F.col("batch_id") < batch_id))
    taken_out = before.select("source", "province", (-F.col("lines")).alias("lines"), (-F.col("total")).alias("total"))
    put_in = newest_shares(touched).select("source", "province", "lines", "total")
    previous = read_snapshot(spark, totals, TOTALS_SCHEMA, before=batch_id)
    changed = previous.unionByName(taken_out).unionByName(put_in).where("province IS NOT NULL")
    summed = changed.groupBy("source", "province").agg(
        F.sum("lines").alias("lines"), F.sum("total").cast("decimal(38,0)").alias("total")
    )
    write_snapshot(summed, totals, batch_id)


def start_redelivery_stream(
    spark: SparkSession, deliveries_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH, every: str | None = "1 minute"
) -> StreamingQuery:
    """Keep totals per source and province under ``out_root`` current as deliveries arrive.

    Takes new files every ``every``, or once over what is there if it is None.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        with kept_in_memory(batch):
            _update(spark, batch, batch_id, out_root)

    stream = delivered_lines(spark, deliveries_dir, files_per_batch).writeStream.queryName("redelivered_totals").foreachBatch(sink)
    stream = stream.option("checkpointLocation", f"{out_root}/_checkpoint")
    return (stream.trigger(processingTime=every) if every else stream.trigger(availableNow=True)).start()


def run_redelivery_stream(
    spark: SparkSession, deliveries_dir: str, out_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Take in the deliveries not processed yet, then return the totals."""
    run_until_drained(start_redelivery_stream(spark, deliveries_dir, out_root, files_per_batch, every=None))
    return read_redelivered_totals(spark, out_root)


def read_redelivered_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """``source, province, total`` of every province that has a valid amount now; a total beyond BIGINT fails."""
    return totals_as_long(read_snapshot(spark, f"{out_root}/totals", TOTALS_SCHEMA).where("lines > 0"))
