"""Exact money arithmetic for line revenue.

Revenue of a line is its discounted price rounded half-up (away from zero) to
cents *per line*, before any sum. Everything stays in decimals: the product of two
``decimal(15,2)`` values is an exact ``decimal(32,4)``, so nothing is lost before
the rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_REVENUE_TYPE = "decimal(18,2)"
TOTAL_REVENUE_TYPE = "decimal(38,2)"


def line_revenue(price: str | Column = "l_extendedprice", discount: str | Column = "l_discount") -> Column:
    """``round(price * (1 - discount), 2)`` with half-up rounding, as ``decimal(18,2)``."""
    price = F.col(price) if isinstance(price, str) else price
    discount = F.col(discount) if isinstance(discount, str) else discount
    exact = price.cast("decimal(15,2)") * (F.lit(1).cast("decimal(15,2)") - discount.cast("decimal(15,2)"))
    return F.round(exact, 2).cast(LINE_REVENUE_TYPE)


def total(col: str | Column) -> Column:
    """Cast a revenue sum to the result type ``decimal(38,2)``."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast(TOTAL_REVENUE_TYPE)


def zero_revenue() -> Column:
    return F.lit(0).cast(TOTAL_REVENUE_TYPE)
