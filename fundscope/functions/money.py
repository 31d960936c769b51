"""Money sums and ratios.

Amounts are decimal(18,2) and are summed as decimals (sums are exact).
Ratios are doubles; `try_divide` makes a zero or missing divisor NULL instead
of failing under ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num, den) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def sum_or_zero(col) -> Column:
    """Sum of non-NULL values, 0 when there are none."""
    c = _c(col)
    return F.coalesce(F.sum(c), F.lit(Decimal("0.00")).cast("decimal(28,2)"))


def sum_where_both(col, other) -> Column:
    """Sum of `col` over rows where both `col` and `other` are known."""
    c, o = _c(col), _c(other)
    return F.sum(F.when(c.isNotNull() & o.isNotNull(), c))


def decimal_lit(value: str) -> Column:
    return F.lit(Decimal(value))
