"""Cleaning raw fact lines: arity and required-field checks, key and amount.

The three fact sources differ only in their layout, so one frozen
:class:`LineLayout` describes each of them and the same operators serve all.
Cleaning is narrow (scan, filter, project): it never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionledger.functions import extract_region, field_at, field_count, present, split_fields


@dataclass(frozen=True)
class LineLayout:
    """Positional layout of one fact source (0-based field positions).

    ``required`` lists every field that must be non-empty, ``key`` is the
    province field and ``amount`` the amount field; ``region_key`` cuts the
    key down to its province-level prefix (for free-text addresses).
    """

    source: str
    arity: int
    key: int
    amount: int
    required: tuple[int, ...]
    region_key: bool = False

    def with_required(self, *positions: int) -> "LineLayout":
        """The same layout with a different set of required fields."""
        return LineLayout(self.source, self.arity, self.key, self.amount, tuple(positions), self.region_key)


# Loan records: 23 fields; province in 21, amount in 4.  The contract number
# (field 3) is the second required field, so a line with an empty amount is
# kept and a line with an empty contract number is dropped.
BANK = LineLayout("bank", 23, key=21, amount=4, required=(3, 21))
# Real-estate projects: 9 fields; province in 1, investment in 4.
ESTATE = LineLayout("estate", 9, key=1, amount=4, required=(1, 4))
# Shop orders: 10 fields; delivery address in 3, amount paid in 7.
NETWORK = LineLayout("network", 10, key=3, amount=7, required=(3, 7), region_key=True)

LAYOUTS = (BANK, ESTATE, NETWORK)


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields`` (split line) and ``n_fields`` (INT) columns."""
    # A single-row generator keeps one evaluation of the split per line: a
    # plain projection would be inlined into every later predicate.
    return lines.withColumn("fields", F.explode(F.array(split_fields(value)))).withColumn(
        "n_fields", field_count("fields")
    )


def well_formed(layout: LineLayout, fields: str = "fields") -> Column:
    """True when a split line has the layout's arity and all required fields."""
    cond = field_count(fields) == F.lit(layout.arity)
    for position in layout.required:
        cond = cond & present(fields, position)
    return cond


def reject_reason(layout: LineLayout, fields: str = "fields") -> Column:
    """First rule a split line breaks, or NULL when it is kept.

    ``arity`` for a wrong field count, else ``missing_key`` for an empty key
    field, else ``missing_required`` for any other empty required field.
    """
    others = [p for p in layout.required if p != layout.key]
    missing_other = F.lit(False)
    for position in others:
        missing_other = missing_other | ~present(fields, position)
    return (
        F.when(field_count(fields) != F.lit(layout.arity), F.lit("arity"))
        .when(~present(fields, layout.key), F.lit("missing_key"))
        .when(missing_other, F.lit("missing_required"))
    )


def province_of(layout: LineLayout, fields: str = "fields") -> Column:
    """Province key as the clean job emits it (untrimmed)."""
    key = field_at(fields, layout.key)
    return extract_region(key) if layout.region_key else key


def clean_lines(lines: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines reduced to ``province`` and raw ``amount`` text.

    Repeated lines stay repeated; nothing is trimmed or parsed.  Columns named
    in ``keep`` (such as ``file_name``) pass through in front.
    """
    split = with_fields(lines.select(*keep, "value"))
    return split.where(well_formed(layout)).select(
        *keep,
        province_of(layout).alias("province"),
        field_at("fields", layout.amount).alias("amount"),
    )


def rejected_lines(lines: DataFrame, layout: LineLayout, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Dropped lines with ``value``, ``n_fields`` and the first broken ``reason``."""
    split = with_fields(lines.select(*keep, "value"))
    reason = reject_reason(layout)
    return split.where(reason.isNotNull()).select(
        F.lit(layout.source).alias("source"), *keep, "value", "n_fields", reason.alias("reason")
    )
