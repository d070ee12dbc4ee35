"""Finding the longest known name that a text begins with.

Comparing every text with every name would grow with their product.  Instead a
text's own beginnings, one per length that names have, are looked up by
equality, so the work is an ordinary join on keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_lengths(names: DataFrame, name: str) -> list[int]:
    """The lengths that names have, in ascending order, without that of the empty name."""
    rows = names.select(F.char_length(name).alias("n")).where("n > 0").distinct().collect()
    return sorted(row.n for row in rows)


def match_longest_prefix(
    texts: DataFrame, text: str, names: DataFrame, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``names`` for the longest name that ``text`` begins with, NULL where none fits.

    Names are compared exactly and should be unique; the empty name fits nothing.  With ``within``, only names
    that have the same values in these columns count.  Every row of ``texts``
    stays once.  Each distinct text is looked up once, however many rows have it.
    """
    beginnings = F.array(*(F.substring(text, 1, n) for n in name_lengths(names, name))).cast("array<string>")
    distinct = texts.select(*within, text).distinct()
    # A text shorter than a length gives the same beginning again, which does no harm.
    tried = distinct.select(*within, text, F.explode(F.array_distinct(beginnings)).alias("_begin"))
    entries = names.where(F.col(name) != "").select(*within, F.col(name).alias("_begin"), F.struct(*(c for c in names.columns if c not in within)).alias("_entry"))
    found = tried.join(entries, [*within, "_begin"]).groupBy(*within, text)
    longest = found.agg(F.max_by("_entry", F.char_length("_begin")).alias("_entry"))
    return texts.join(longest, [*within, text], "left").select(texts.columns + ["_entry.*"])
