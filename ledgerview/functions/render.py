"""Rendering of view rows as result text lines.

The result line format read by consumers of the result files (values appear verbatim):
``RealTimeResult(isValid=true, l_orderkey=10, o_orderdate=1995-03-01, o_shippriority=0, revenue=90.00)``
Dates print as ``yyyy-mm-dd`` and revenue with exactly two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_LINE_FORMAT = "RealTimeResult(isValid=%s, l_orderkey=%d, o_orderdate=%s, o_shippriority=%d, revenue=%s)"


def result_line(
    is_valid: str | Column = "is_valid",
    orderkey: str | Column = "l_orderkey",
    orderdate: str | Column = "o_orderdate",
    shippriority: str | Column = "o_shippriority",
    revenue: str | Column = "revenue",
) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in (is_valid, orderkey, orderdate, shippriority, revenue)]
    valid, key, day, prio, rev = cols
    return F.format_string(
        RESULT_LINE_FORMAT,
        F.when(valid, F.lit("true")).otherwise(F.lit("false")),
        key,
        F.date_format(day, "yyyy-MM-dd"),
        prio,
        rev.cast("decimal(38,2)").cast("string"),
    )
