"""The landing directory: listing its data files and landing them in a raw zone.

Data files are delivered into one flat landing directory.  A file is a data
file when it is a regular, non-empty file whose name does not start with
``_`` or ``.`` (markers such as ``_SUCCESS``, hidden lock files and empty
leftovers of interrupted uploads are skipped).  Its dataset follows its name
prefix.

Landing copies each data file byte for byte to ``<raw>/<dataset>/<name>``.
The copy is distributed: Spark lists the files (without reading them), packs
them into tasks by size, and every task streams its own files.  A copy appears
under its final name only when it is complete; a short copy fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.functions._cols import as_col
from regionledger.operators import number_rows, require

# Name prefixes of delivered files, and the dataset each one feeds.
DATASET_PREFIXES = {
    "bank_loans_": "bank",
    "estate_invest_": "estate",
    "eshop_orders_": "network",
    "fiscal_revenue_": "revenue",
}

MANIFEST_SCHEMA = "dataset string, file_name string, lines long, size_bytes long"

COPY_CHUNK_BYTES = 4 << 20


def dataset_of(file_name: Column | str) -> Column:
    """Dataset label of a delivered file from its name prefix, ``other`` when none matches."""
    name = as_col(file_name)
    out = F.lit("other")
    for prefix, dataset in reversed(list(DATASET_PREFIXES.items())):
        out = F.when(name.startswith(prefix), F.lit(dataset)).otherwise(out)
    return out


def is_data_file(name: Column | str, size: Column | str) -> Column:
    """True for a non-empty file whose name does not start with '_' or '.'."""
    n = as_col(name)
    return (as_col(size) > F.lit(0)) & ~n.startswith("_") & ~n.startswith(".")


def file_manifest(listing: DataFrame) -> DataFrame:
    """``slot, file_name, size_bytes``: data files of a listing, numbered by name.

    ``listing`` has ``entry_name, entry_type, size_bytes``.  Slots run from 1
    in the UTF-8 byte order of the names, without gaps.
    """
    files = listing.where(
        (F.col("entry_type") == F.lit("file")) & is_data_file("entry_name", F.coalesce("size_bytes", F.lit(0)))
    ).select(F.col("entry_name").alias("file_name"), "size_bytes")
    return number_rows(files, ["file_name"], name="slot").select("slot", "file_name", "size_bytes")


def list_data_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``path, file_name, size_bytes, modified_at`` of the data files in a directory.

    Reads file metadata only; the contents are not loaded.
    """
    found = spark.read.format("binaryFile").load(landing_dir).select("path", "length", "modificationTime")
    return described_files(found)


def described_files(found: DataFrame) -> DataFrame:
    """Name, size and dataset of listed files (``path, length, modificationTime``), data files only."""
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    files = found.select(
        "path",
        name.alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    return files.where(is_data_file("file_name", "size_bytes")).withColumn("dataset", dataset_of("file_name"))


def _filesystem_opener():
    """A function that travels with a Spark job, so executors need only pyarrow to run it."""

    def open_fs(path: str):
        import pyarrow.fs as pafs

        scheme, colon, rest = path.partition(":")
        if not colon or "/" in scheme:
            return pafs.LocalFileSystem(), path
        if scheme == "file":
            return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
        host, _, inside = rest.removeprefix("//").partition("/")
        fs, base = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
        return fs, f"{base.rstrip('/')}/{inside}"

    return open_fs


# The pyarrow filesystem of a path and the path within it. Paths are taken as Spark prints them, so '#', '%' and
# spaces in names stand for themselves.
filesystem_of = _filesystem_opener()


def _copy_files(raw_dir: str):
    """A ``mapInPandas`` function copying each listed file under ``raw_dir``."""
    open_fs, chunk_bytes = filesystem_of, COPY_CHUNK_BYTES

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        import pandas as pd_

        out_fs, out_root = open_fs(raw_dir)
        for pdf in batches:
            rows = []
            for path, name, size, dataset in zip(pdf["path"], pdf["file_name"], pdf["size_bytes"], pdf["dataset"]):
                in_fs, in_path = open_fs(path)
                folder = f"{out_root.rstrip('/')}/{dataset}"
                out_fs.create_dir(folder, recursive=True)
                # Hidden from readers, and never shared by two attempts of a task.
                part = f"{folder}/.{uuid.uuid4().hex}.part"
                copied, newlines, last = 0, 0, b""
                with in_fs.open_input_stream(in_path) as src, out_fs.open_output_stream(part) as dst:
                    while chunk := src.read(chunk_bytes):
                        dst.write(chunk)
                        copied += len(chunk)
                        newlines += chunk.count(b"\n")
                        last = chunk[-1:]
                landed = out_fs.get_file_info(part).size
                if copied != int(size) or landed != int(size):
                    out_fs.delete_file(part)
                    raise OSError(f"short copy of {name}: listed {size} bytes, read {copied}, landed {landed}")
                out_fs.move(part, f"{folder}/{name}")
                lines = newlines + (1 if copied and last != b"\n" else 0)
                rows.append((dataset, name, lines, copied))
            yield pd_.DataFrame(rows, columns=["dataset", "file_name", "lines", "size_bytes"])

    return copy


def not_shorter_than_listed(files: DataFrame, listing: DataFrame) -> DataFrame:
    """``files``, failing the job on one smaller than the sender's ``listing`` (``entry_name, size_bytes``) says.

    A file may have grown since it was listed, and one that is not listed passes.
    """
    listed = listing.groupBy(F.col("entry_name").alias("file_name")).agg(F.max("size_bytes").alias("_listed"))
    message = F.concat(F.lit("file shorter than listed: "), F.col("file_name"))
    sized = files.join(listed, "file_name", "left")
    return require(sized, F.coalesce(F.col("size_bytes") >= F.col("_listed"), F.lit(True)), message).drop("_listed")


def land_files(files: DataFrame, raw_dir: str) -> DataFrame:
    """Lazily copy ``files`` (from :func:`list_data_files`) to ``raw_dir/<dataset>/``.

    Returns the landed-file manifest ``dataset, file_name, lines, size_bytes``;
    the copies happen when it is evaluated, once per evaluation (a copy
    replaces the same target, so a retried task lands the same bytes).
    """
    return files.select("path", "file_name", "size_bytes", "dataset").mapInPandas(
        _copy_files(raw_dir), MANIFEST_SCHEMA
    )


def run_ingest(
    spark: SparkSession, landing_dir: str, raw_dir: str, manifest_dir: str, listing: DataFrame | None = None
) -> DataFrame:
    """Land every data file of ``landing_dir`` under ``raw_dir`` and write the manifest.

    With the sender's ``listing``, a file shorter than listed fails the job.
    The manifest (Parquet) replaces ``manifest_dir``; it is returned as written.
    """
    files = list_data_files(spark, landing_dir)
    if listing is not None:
        files = not_shorter_than_listed(files, listing)
    land_files(files, raw_dir).write.mode("overwrite").parquet(manifest_dir)
    return spark.read.parquet(manifest_dir)
