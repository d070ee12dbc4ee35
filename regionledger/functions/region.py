"""Cutting a free-text Chinese address down to its province-level key.

Shop addresses carry the province first when they carry it at all.  The rule
keeps the address up to and including the earliest province marker, in this
order of precedence:

1. through the first ``省`` (province) or ``自治区`` (autonomous region),
   whichever starts first;
2. otherwise through the first ``市`` (municipality or city);
3. otherwise the whole address.

There is no list of valid names, so ``深圳市南山区`` gives a city
(``深圳市``) and ``北京市东城区省府路`` gives ``北京市东城区省``.  The result is
always a prefix of the address, and applying the rule to its own result
returns that result unchanged.

The rule is written with ``instr``/``substring`` rather than regular
expressions: they are plain substring searches inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionledger.functions._cols import as_col

# Province-level markers of Chinese administrative names.
PROVINCE_MARK = "省"
AUTONOMOUS_REGION_MARK = "自治区"
MUNICIPALITY_MARK = "市"


def extract_region(address: Column | str) -> Column:
    """Province-level prefix of ``address`` by the rule in the module docstring."""
    a = as_col(address)
    p = F.instr(a, PROVINCE_MARK)
    q = F.instr(a, AUTONOMOUS_REGION_MARK)
    m = F.instr(a, MUNICIPALITY_MARK)
    one = F.lit(1)
    province_first = (p > 0) & ((q == 0) | (p < q))
    region_first = q > 0
    return (
        F.when(province_first, a.substr(one, p))
        .when(region_first, a.substr(one, q + F.lit(len(AUTONOMOUS_REGION_MARK) - 1)))
        .when(m > 0, a.substr(one, m))
        .otherwise(a)
    )
