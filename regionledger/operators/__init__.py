"""Table-level operators: cleaning, aggregation, joins and numbering."""

from regionledger.operators.cleaning import (
    BANK,
    ESTATE,
    LAYOUTS,
    NETWORK,
    LineLayout,
    clean_lines,
    province_of,
    reject_reason,
    rejected_lines,
    well_formed,
    with_fields,
)
from regionledger.operators.numbering import number_rows
from regionledger.operators.relational import (
    complete,
    last_per_key,
    pivot_sources,
    require,
    sum_by_key,
    union_sources,
)

__all__ = [
    "BANK",
    "ESTATE",
    "LAYOUTS",
    "NETWORK",
    "LineLayout",
    "clean_lines",
    "complete",
    "last_per_key",
    "number_rows",
    "pivot_sources",
    "province_of",
    "reject_reason",
    "rejected_lines",
    "require",
    "sum_by_key",
    "union_sources",
    "well_formed",
    "with_fields",
]
