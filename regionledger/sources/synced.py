"""Keeping a raw zone in step with a landing directory that changes.

Files are compared by the checksum of their bytes, whatever their sizes and
times say, and only new and changed ones are copied.  Every sync copies into a
folder of its own and then publishes a manifest of the files that make up the
zone now.  Readers follow the newest manifest: they never see a sync half done,
and one that fails leaves the zone as it was.  A withdrawn or replaced file is
out of the zone once the manifest is; its old copy can be deleted when no
reader needs it any more.  One sync at a time is expected.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regionledger.operators import require
from regionledger.plans.workspace import run_folder
from regionledger.sources.landing import COPY_CHUNK_BYTES, filesystem_of, land_files, list_data_files
from regionledger.sources.published import publish, read_published

#: A row for each file of the zone, and for each that the last sync removed, which has neither path nor checksum.
MANIFEST = "file_name string, dataset string, action string, size_bytes long, sha256 string, path string"


def with_checksums(files: DataFrame) -> DataFrame:
    """Add ``sha256``, the digest of the bytes at ``path``; every task reads its own files in chunks."""
    open_fs, chunk_bytes = filesystem_of, COPY_CHUNK_BYTES

    def digest(path: str) -> str:
        import hashlib

        fs, inside = open_fs(path)
        sha = hashlib.sha256()
        with fs.open_input_stream(inside) as source:
            while chunk := source.read(chunk_bytes):
                sha.update(chunk)
        return sha.hexdigest()

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(sha256=[digest(path) for path in rows["path"]])

    return files.mapInPandas(add, T.StructType([*files.schema.fields, T.StructField("sha256", T.StringType())]))


def read_synced(spark: SparkSession, zone: str) -> DataFrame:
    """The files that make up the zone: ``file_name, dataset, action, size_bytes, sha256, path``."""
    return read_published(spark, f"{zone}/manifest", MANIFEST).where("path IS NOT NULL")


def compared(files: DataFrame, zone_files: DataFrame) -> DataFrame:
    """What to do with each file of the landing directory or the zone: add, replace, keep or remove it."""
    names = ("path", "dataset", "size_bytes", "sha256")
    new = files.select("file_name", F.struct(*names).alias("new"))
    old = zone_files.select("file_name", F.struct(*names).alias("old"))
    action = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.sha256") == F.col("new.sha256"), "kept")
        .otherwise("replaced")
    )
    return new.join(old, "file_name", "full").withColumn("action", action)


def sync_landing(spark: SparkSession, landing_dir: str, zone: str) -> DataFrame:
    """Bring ``zone`` up to date with the data files of ``landing_dir``; the new manifest, removed files included.

    Fails, with the zone as it was, when a copy's checksum differs from that of its source.
    """
    listed = run_folder(spark, "landing-checksums")
    with_checksums(list_data_files(spark, landing_dir)).write.parquet(listed)
    changes = compared(spark.read.parquet(listed), read_synced(spark, zone))

    copies = f"{zone}/files/{uuid4().hex}"
    to_copy = changes.where(F.col("action").isin("added", "replaced")).select("file_name", "new.path", "new.size_bytes", "new.dataset")
    # a fixed number of tasks: rows are small, files may not be
    dealt = to_copy.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name")
    path = F.concat_ws("/", F.lit(copies), "dataset", "file_name")
    copied = with_checksums(land_files(dealt, copies).select("file_name", path.alias("path")))
    copied = copied.select("file_name", F.struct("path", "sha256").alias("copy"))

    done = changes.join(copied, "file_name", "left")
    right = F.col("copy").isNull() | (F.col("copy.sha256") == F.col("new.sha256"))
    done = require(done, right, F.concat(F.lit("copy differs from its source: "), F.col("file_name")))
    manifest = done.select(
        "file_name",
        F.coalesce("new.dataset", "old.dataset").alias("dataset"),
        "action",
        F.coalesce("new.size_bytes", F.lit(0)).alias("size_bytes"),
        "new.sha256",
        F.when(F.col("action") == "kept", F.col("old.path")).otherwise(F.col("copy.path")).alias("path"),
    )
    publish(manifest, f"{zone}/manifest")
    return read_published(spark, f"{zone}/manifest", MANIFEST)
