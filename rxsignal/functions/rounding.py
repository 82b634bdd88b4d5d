"""Rounding rules used by every result table.

Spark's ``round`` on a double rounds the decimal text of the value, which can
disagree with other engines on ties. Results here must be reproducible across
engines, so two explicit rules are used instead:

* ratios of counts are rounded half up *exactly*, in integer arithmetic;
* statistics computed in double precision use ``floor(x * 10^k + 0.5) / 10^k``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int) -> Column:
    """Half-up rounding of a non-negative double to ``places`` decimals."""
    scale = float(10**places)
    return (F.floor(x.cast("double") * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def pct_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up on the exact ratio; null when whole is 0.

    With ``s = 10^places`` the rounded value is ``(2*100*s*part + whole) div (2*whole) / s``,
    computed on longs so no floating-point error enters the rounding decision.
    """
    scale = 10**places
    num = F.lit(2 * 100 * scale) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    q = F.when(whole.cast("long") > 0, F.call_function("div", num, den))
    return (q.cast("double") / F.lit(float(scale))).cast("double")


def scaled_sum(x: Column, places: int = 1) -> Column:
    """Aggregate: sum of ``x * 10^places`` as an exact long (x already has ``places`` decimals)."""
    return F.sum(F.round(x.cast("double") * F.lit(float(10**places))).cast("long"))


def mean_half_up(scaled_total: Column, count: Column, places: int = 1) -> Column:
    """Exact mean rounded half up, from an integer ``scaled_sum`` and a count; null when count is 0."""
    t = scaled_total.cast("long")
    n = count.cast("long")
    q = F.when(n > 0, F.call_function("div", F.lit(2) * t + n, F.lit(2) * n))
    return q.cast("double") / F.lit(float(10**places))
