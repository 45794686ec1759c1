"""Money expressions.

Money is DECIMAL(15,4) and is never summed as floating point. Totals are rounded
to cents half away from zero (``round``, not banker's ``bround``) and reported as
DECIMAL(38,2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY, MONEY_TOTAL


def round_money(col: Column) -> Column:
    """Round to 2 decimals, half away from zero, typed DECIMAL(38,2)."""
    return F.round(col, 2).cast(MONEY_TOTAL)


def money(col: Column) -> Column:
    """Cast to the stored money type, DECIMAL(15,4), rounding half away from zero."""
    return col.cast(MONEY)


def sum_or_zero(col: Column) -> Column:
    """Sum in which NULL adds nothing and an all-NULL group gives 0."""
    return F.coalesce(F.sum(col), F.lit(0))


def rounded_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    For money values with at most 2 decimals. Spark divides decimals at an
    intermediate scale, and rounding that result again can round twice (a true
    0.3972497 becomes 0.397250 and then 0.3973). Here both sides are taken in
    whole cents, and the rounded quotient is an exact multiple divided out, so
    no intermediate rounding can change it. NULL when ``den`` is 0.
    """
    whole = "decimal(38,0)"
    n = (num * 100).cast(whole)
    d = (den * 100).cast(whole)
    scale = F.lit(10**digits).cast(whole)
    top = (F.abs(n) * scale * 2 + F.abs(d)).cast(whole)
    bottom = (F.abs(d) * 2).cast(whole)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast(whole)
    signed = (F.signum(n) * F.signum(d)).cast(whole) * quotient
    return F.when(d != 0, (signed / scale).cast(f"decimal(38,{digits})"))
