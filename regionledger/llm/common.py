"""Column and table helpers shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.plans.workspace import run_folder
from regionledger.sources.landing import filesystem_of

#: The white space that separates words, besides the space itself.
SPACES = "\t\n\x0b\x0c\r"

#: Texts vary in length, so batches for Python workers are bounded by bytes. Workers and the JVM both hold a few of them.
BATCH_SETTING, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often and however deep in lambdas body uses it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Sum of an array of integers, 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written once under the session's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of what came before.
    """
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def bucketed(table: DataFrame, by: str, made: Callable[[DataFrame], DataFrame], name: str) -> Iterator[DataFrame]:
    """made(table), stored in buckets of the column ``by``, which made keeps: joins on it then move the other side only.

    The rows are dealt to their buckets before ``made`` adds to them. The buckets are deleted when the block ends, so
    what is read from them has to be stored by then.
    """
    spark = table.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entry, folder = f"{name}_{uuid4().hex}", run_folder(spark, name)
    rows = made(table.repartition(buckets, by))
    rows.write.bucketBy(buckets, by).saveAsTable(entry, format="parquet", path=folder)
    try:
        yield spark.table(entry)
    finally:
        spark.sql(f"DROP TABLE {entry}")
        files, path = filesystem_of(folder)
        files.delete_dir(path)


def share_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once, so that they needn't have it installed.

    Where the session does not say how much goes to a worker at a time, it becomes BATCH.
    """
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, BATCH)
    root = Path(__file__).parents[2]
    sent = getattr(spark.sparkContext, "_shared_package", None)
    if sent is None:
        name = Path(__file__).parents[1].name
        sent = shutil.make_archive(f"{tempfile.mkdtemp(prefix='run-')}/{name}", "zip", root, name)
        spark.sparkContext.addPyFile(sent)
        spark.sparkContext._shared_package = sent
