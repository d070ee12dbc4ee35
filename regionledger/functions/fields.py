"""Splitting headerless, unquoted comma-separated lines into fields.

The delivered files use a plain comma as separator and give quotes no
meaning, so a line is split at every comma.  Trailing empty pieces are
dropped, which makes a line whose last field is empty one field shorter
than its layout, while surplus trailing commas are harmless.  An empty line
has one empty field; a line of commas only has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionledger.functions._cols import as_col


def split_fields(value: Column | str) -> Column:
    """ARRAY<STRING> of the comma-separated pieces of ``value``.

    Pieces are not trimmed.  ``'a,,b'`` gives ``[a, '', b]``,
    ``'a,b,,'`` gives ``[a, b]``, ``''`` gives ``['']`` and ``',,'`` gives ``[]``.
    """
    v = as_col(value)
    stripped = F.rtrim(v, F.lit(","))
    only_commas = (stripped == F.lit("")) & (v != F.lit(""))
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def field_count(fields: Column | str) -> Column:
    """Number of fields in an array built by :func:`split_fields`, as INT."""
    return F.size(as_col(fields)).cast("int")


def field_at(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position, or NULL when the line is shorter."""
    return F.get(as_col(fields), position)


def present(fields: Column | str, position: int) -> Column:
    """True when the field exists and is not the empty string.

    Whitespace counts as content, so a field holding one space is present.
    """
    f = field_at(fields, position)
    return F.coalesce(f != F.lit(""), F.lit(False))
