"""Text helpers: key trimming, byte-order marks and record rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionledger.functions._cols import as_col

# Every character from U+0000 to U+0020: what a classic string trim removes.
# Ideographic space (U+3000) is not among them and is kept.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))

BYTE_ORDER_MARK = "\ufeff"

# What pads a key in hand-kept files: also the ideographic space and a byte-order mark.
KEY_PADDING = CONTROL_AND_SPACE + "\u3000" + BYTE_ORDER_MARK


def trim_key(key: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; U+3000 and others stay."""
    return F.btrim(as_col(key), F.lit(CONTROL_AND_SPACE))


def strip_padding(key: Column | str) -> Column:
    """Strip ``KEY_PADDING`` from both ends."""
    return F.btrim(as_col(key), F.lit(KEY_PADDING))


def strip_bom(text: Column | str) -> Column:
    """Remove one leading U+FEFF."""
    t = as_col(text)
    return F.when(t.startswith(BYTE_ORDER_MARK), F.substring(t, 2, 2**31 - 1)).otherwise(t)


def number_text(value: Column | str) -> Column:
    """Numbers as text in the JVM's own format.

    Integers print as plain digits with a leading '-' when negative.  Doubles
    print as the shortest decimal that reads back as the same double, with at
    least one digit after the point (``12.0``, ``-0.01``) below 10^7, and in
    ``1.0E7`` notation from 10^7 up.
    """
    return as_col(value).cast("string")


def join_record(*columns: Column | str) -> Column:
    """Comma-joined record text; a NULL becomes an empty field, never a gap."""
    parts = [F.coalesce(number_text(c), F.lit("")) for c in columns]
    return F.concat_ws(",", *parts)
