"""Shared pieces of the streaming jobs.

Streams read delivered files from a landing directory with Spark's file
source: files are taken oldest first by modification time, a few per
micro-batch, and all lines of a file arrive in the same batch.  Progress
lives in the query's checkpoint, so a restarted query continues with the
first file it has not committed.

Sinks are ``foreachBatch`` functions that write one folder per batch id
(``<table>/batch_id=<n>``) or one snapshot per batch id, replacing that
folder.  Snapshots take turns in a few slots
(``<table>/slot=<n mod KEPT_SNAPSHOTS>/version=<n>``), so old ones are
replaced and finding the newest takes the same few steps for ever.  A batch
that is replayed after a failure rewrites its own folder with the same rows,
so every file contributes exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionledger.sources.landing import dataset_of, filesystem_of
from regionledger.sources.text import plain_name

FACT_SOURCES = ("bank", "estate", "network")

# Files are never ignored for being old: a late delivery still counts.
MAX_FILE_AGE = "36500d"
# A batch takes the files that are waiting, up to so many, so a stream keeps up with its deliveries.
FILES_PER_BATCH = 1000
# A reader of a snapshot has this many batches' time before the stream replaces it.
KEPT_SNAPSHOTS = 10


def fact_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming ``source, file_name, value`` over the fact files of a landing directory."""
    lines = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("lineSep", "\n")
        .load(landing_dir)
        .select(plain_name(F.col("_metadata.file_name")).alias("file_name"), "value")
    )
    source = dataset_of("file_name")
    return lines.select(source.alias("source"), "file_name", "value").where(source.isin(*FACT_SOURCES))


def batch_folder(table: str, batch_id: int) -> str:
    """The folder one batch writes in a batch-partitioned table."""
    return f"{table}/batch_id={batch_id}"


def write_snapshot(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as snapshot ``version`` of ``table``, in place of the one ``KEPT_SNAPSHOTS`` before it."""
    rows = df.withColumn("version", F.lit(version)).write.mode("overwrite").partitionBy("version")
    rows.option("partitionOverwriteMode", "static").parquet(f"{table}/slot={version % KEPT_SNAPSHOTS}")


def snapshot_folders(table: str) -> dict[int, str]:
    """The folder of each completed snapshot (``_SUCCESS`` present) that has rows, by version."""
    import pyarrow.fs as pafs

    fs, root = filesystem_of(table)
    found = {}
    for slot in range(KEPT_SNAPSHOTS):
        entries = fs.get_file_info(pafs.FileSelector(f"{root}/slot={slot}", allow_not_found=True))
        if any(entry.base_name == "_SUCCESS" for entry in entries):
            for entry in entries:
                if entry.base_name.startswith("version="):
                    found[int(entry.base_name.removeprefix("version="))] = f"{table}/slot={slot}/{entry.base_name}"
    return found


def read_snapshot(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest completed snapshot of ``table`` older than ``before``, if given (empty with ``schema`` when none)."""
    folders = {v: folder for v, folder in snapshot_folders(table).items() if before is None or v < before}
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[max(folders)])


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of a batch-partitioned table (without the batch id)."""
    import pyarrow.fs as pafs

    fs, root = filesystem_of(table)
    if fs.get_file_info(root).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    columns = [field.strip().split(" ")[0] for field in schema.split(",")]
    return spark.read.parquet(table).select(*columns)


@contextmanager
def kept_in_memory(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch that is read more than once, and let go of it even when the batch fails."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
