"""Exact money arithmetic with half-up rounding.

Money stays DECIMAL end to end.  Spark's ``round`` on decimals rounds half up
(away from zero), which is what every report wants.  Means and percentages are
computed with exact integral division so that they are rounded once: ``avg``
followed by ``round`` rounds twice (first to the input scale + 4) and can move
a value lying just under a half-cent up to the next cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round a decimal half up to ``scale`` places, as DECIMAL(38, scale)."""
    return F.round(_col(c), scale).cast(f"decimal(38,{scale})")


def half_up_quotient(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Evaluates ``sign * floor((2 * 10^scale * |a| + |b|) / (2 * |b|))`` with
    Spark's exact integral ``div`` and returns DECIMAL(38, scale).  Null when
    either side is null or the denominator is zero.
    """
    a = _col(numerator)
    b = _col(denominator)
    units = F.call_function(
        "div",
        F.abs(a) * F.lit(2 * 10**scale) + F.abs(b),
        F.abs(b) * F.lit(2),
    )
    sign = F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))
    scaled = (units * sign).cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")
    return F.when(b != 0, scaled.cast(f"decimal(38,{scale})"))


def mean_half_up(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half up, as DECIMAL(38, scale)."""
    return half_up_quotient(total, count, scale)


def pct_half_up(part: str | Column, whole: str | Column, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half up; null when ``whole`` is 0.

    The default type DECIMAL(5,2) holds shares from 0.00 to 100.00.
    """
    return half_up_quotient(_col(part) * F.lit(100), whole, scale).cast(f"decimal({precision},{scale})")
