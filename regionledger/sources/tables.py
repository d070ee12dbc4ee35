"""Reading the delivered tables (Parquet, one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Line tables of the three fact sources, by source label.
LINE_TABLES = {"bank": "loan_lines", "estate": "estate_lines", "network": "shop_lines"}
REVENUE_TABLE = "revenue_lines"
LISTING_TABLE = "source_listing"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Raw lines of one fact source: ``file_name, value, landed_at``."""
    return read_table(spark, tables_dir, LINE_TABLES[source]).select("file_name", "value", "landed_at")


def read_all_lines(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Raw lines of every fact source, by source label."""
    return {source: read_lines(spark, tables_dir, source) for source in LINE_TABLES}
