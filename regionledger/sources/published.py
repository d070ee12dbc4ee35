"""Tables that are replaced as a whole while others read them.

Each publication writes a new version into a folder of its own, which Spark
marks as complete in its last step.  Readers take the newest complete version.
They always find a whole one, and a run that fails, even while writing, leaves
nothing that they would see.  Earlier versions stay; nobody needs them once
their readers have finished.  One writer at a time is expected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionledger.sources.landing import filesystem_of


def versions(table: str, complete: bool = True) -> list[int]:
    """Numbers of the versions under ``table`` in ascending order; by default only of those that are complete."""
    import pyarrow.fs as pafs

    fs, root = filesystem_of(table)
    folders = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    found = {int(f.base_name.removeprefix("version=")): f.path for f in folders if f.base_name.startswith("version=")}
    if complete:
        marks = fs.get_file_info([f"{path}/_SUCCESS" for path in found.values()])
        found = {n: path for (n, path), mark in zip(found.items(), marks) if mark.type != pafs.FileType.NotFound}
    return sorted(found)


def publish(df: DataFrame, table: str) -> int:
    """Make the rows of ``df`` the content of ``table``; the number of the new version."""
    version = max(versions(table, complete=False), default=0) + 1
    df.write.parquet(f"{table}/version={version}")
    return version


def read_published(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest complete version of ``table``, without rows when there is none yet."""
    complete = versions(table)
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={complete[-1]}")
