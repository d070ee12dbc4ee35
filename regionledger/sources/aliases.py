"""Short and former province names, kept current by change files.

A change file has lines ``name,province[,note]``.  Each line with a name decides
that name anew: with a province it puts the name in force, without one it
withdraws it.  Later lines win over earlier ones, and later files (by name) over
earlier files.  Both fields are stripped of padding; lines without a name are
skipped.

The stored table remembers which line decided a name last, and withdrawn names
too.  Files can therefore be applied in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.functions import field_at, split_fields, strip_padding
from regionledger.sources.published import publish, read_published

ALIAS_TABLE = "alias_lines"
DECISIONS_SCHEMA = "alias string, province string, changed_in string, line_no int"


def _last_decisions(decisions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("province", "changed_in", "line_no"), F.struct("changed_in", "line_no"))
    return decisions.groupBy("alias").agg(latest.alias("last")).select("alias", "last.*")


def alias_decisions(alias_lines: DataFrame) -> DataFrame:
    """What ``file_name, line_no, value`` lines decide last for each name; a withdrawn name has no province."""
    fields = split_fields("value")
    lines = alias_lines.select(
        strip_padding(field_at(fields, 0)).alias("alias"),
        F.nullif(strip_padding(field_at(fields, 1)), F.lit("")).alias("province"),
        F.col("file_name").alias("changed_in"),
        F.col("line_no").cast("int").alias("line_no"),
    )
    return _last_decisions(lines.where("alias <> ''"))


def in_force(decisions: DataFrame) -> DataFrame:
    """``alias, province, changed_in`` of the names that are not withdrawn."""
    return decisions.where("province IS NOT NULL").select("alias", "province", "changed_in")


def apply_alias_changes(spark: SparkSession, alias_lines: DataFrame, table: str) -> DataFrame:
    """Bring the stored table up to date with the lines of one or more change files; the names then in force.

    Readers of the table find its old state until the new one is complete.
    """
    stored = read_published(spark, table, DECISIONS_SCHEMA)
    publish(_last_decisions(stored.unionByName(alias_decisions(alias_lines))), table)
    return read_aliases(spark, table)


def read_aliases(spark: SparkSession, table: str) -> DataFrame:
    """The names in force in the stored table."""
    return in_force(read_published(spark, table, DECISIONS_SCHEMA))
