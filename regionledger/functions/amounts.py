"""Amount parsing, exact sums and unit conversion.

Fact amounts are integer yuan written as text.  A valid amount is an optional
sign followed by ASCII digits and nothing else, inside the signed 64-bit
range; leading zeros are allowed.  Spark's own cast is more lenient (it trims
padding), so validity is a pattern test plus a range test.

Report values are in units of 10^8 yuan truncated toward zero at two
decimals: ``trunc(x / 10^6) / 100``.  Revenue arrives in 10^8 yuan as decimal
text and is brought to whole yuan first, either through a binary double (the
historical behaviour, where ``1.13`` becomes 112,999,999 yuan) or exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionledger.functions._cols import as_col

# Optional sign, then one or more ASCII digits; \A and \z anchor the whole
# text so a trailing line terminator does not slip through.
AMOUNT_PATTERN = r"\A[+-]?[0-9]+\z"

# Yuan per report unit (10^8) and the two-decimal step of the report (10^6).
YUAN_PER_UNIT = 100_000_000
YUAN_PER_CENT_OF_UNIT = 1_000_000

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Exact sums run in DECIMAL(38,0): no partial sum of 64-bit values can wrap,
# and the result is range-checked before it is narrowed back to BIGINT.
EXACT_SUM_TYPE = "decimal(38,0)"


def is_valid_amount(amount: Column | str) -> Column:
    """True when the text is a signed base-10 integer inside BIGINT range."""
    a = as_col(amount)
    ok = a.rlike(AMOUNT_PATTERN) & a.try_cast("long").isNotNull()
    return F.coalesce(ok, F.lit(False))


def parse_amount(amount: Column | str) -> Column:
    """BIGINT value of a valid amount, NULL for an invalid one."""
    a = as_col(amount)
    return F.when(is_valid_amount(a), a.try_cast("long"))


def exact_sum(amount: Column | str) -> Column:
    """Aggregate: exact sum of BIGINT values as DECIMAL(38,0)."""
    return F.sum(as_col(amount).cast(EXACT_SUM_TYPE))


def fits_long(value: Column | str) -> Column:
    """True when an exact (decimal) value lies inside the BIGINT range."""
    v = as_col(value)
    return v.between(F.lit(LONG_MIN).cast(EXACT_SUM_TYPE), F.lit(LONG_MAX).cast(EXACT_SUM_TYPE))


def base_units_from_double_text(text: Column | str) -> Column:
    """Whole yuan from revenue text in 10^8 units, through a binary double.

    The text is read as the nearest double, multiplied by 10^8 in double
    arithmetic and truncated toward zero, so ``1.13`` gives 112,999,999.
    NULL when the text is not a number or the result is not a finite BIGINT.
    """
    d = as_col(text).try_cast("double")
    scaled = d * F.lit(float(YUAN_PER_UNIT))
    finite = ~F.isnan(scaled) & (F.abs(scaled) < F.lit(9.2e18))
    return F.when(d.isNotNull() & finite, scaled.cast("long"))


def base_units_from_exact_text(text: Column | str) -> Column:
    """Whole yuan from revenue text in 10^8 units, computed exactly.

    The point is moved eight places right in the text itself and the digits
    after it are dropped, so no digit is ever rounded, however many there are:
    ``8577.13`` gives 857,713,000,000.  NULL when the text is not a plain
    decimal number (an optional sign, digits and at most one point, white space
    around them) or the result does not fit BIGINT.
    """
    plain = F.regexp_replace(as_col(text), r"^\s+|\s+$", "")
    part = lambda group: F.regexp_extract(plain, r"^([+-]?)([0-9]*)\.?([0-9]*)$", group)
    digits = F.concat(part(1), part(2), F.rpad(F.substring(part(3), 1, 8), 8, "0"))
    return F.when(plain.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), digits.try_cast("long"))


def to_report_units(yuan: Column | str) -> Column:
    """DOUBLE in 10^8 yuan, truncated toward zero at two decimals.

    ``199999999`` gives 1.99, ``-1999999`` gives -0.01 and ``-999999`` gives
    0.0 (never -0.0): integral division truncates toward zero before the
    single division by 100.
    """
    y = as_col(yuan)
    hundredths = F.call_function("div", y, F.lit(YUAN_PER_CENT_OF_UNIT))
    return hundredths / F.lit(100.0)
