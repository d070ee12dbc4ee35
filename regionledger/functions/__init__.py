"""Column expressions built from Spark's native functions.

Every function here returns a :class:`pyspark.sql.Column`, so it runs inside
whole-stage code generation with no Python evaluation.
"""

from regionledger.functions.amounts import (
    AMOUNT_PATTERN,
    base_units_from_double_text,
    base_units_from_exact_text,
    exact_sum,
    fits_long,
    is_valid_amount,
    parse_amount,
    to_report_units,
)
from regionledger.functions.fields import field_at, field_count, present, split_fields
from regionledger.functions.region import extract_region
from regionledger.functions.text import join_record, number_text, strip_bom, strip_padding, trim_key

__all__ = [
    "AMOUNT_PATTERN",
    "base_units_from_double_text",
    "base_units_from_exact_text",
    "exact_sum",
    "extract_region",
    "field_at",
    "field_count",
    "fits_long",
    "is_valid_amount",
    "join_record",
    "number_text",
    "parse_amount",
    "present",
    "split_fields",
    "strip_bom",
    "strip_padding",
    "to_report_units",
    "trim_key",
]
