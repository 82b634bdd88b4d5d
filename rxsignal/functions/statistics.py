"""Disproportionality statistics over 2x2 report counts, as column expressions.

For a drug D and reaction R among N reports with a suspect drug:

    a = reports with D and R      b = n_drug - a
    c = n_reaction - a            d = N - n_drug - c

Every cell gets a 0.5 continuity correction (always, not only for zero
cells). Estimates are rounded to 3 places, chi-squared to 2, and the 95%
intervals start from the *rounded* estimate. Everything is computed in double
precision; undefined values (a zero denominator, the log of 0) give null.

References: Evans, Waller and Davis (2001) for the PRR signal rule; van
Puijenbroek et al. (2002) for the reporting odds ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsignal.functions.rounding import round_half_up

Z_95 = 1.96
CORRECTION = 0.5

# Signal thresholds.
PRR_MIN = 2.0
CHI_SQUARED_MIN = 4.0
A_MIN = 3
ROR_LOWER_MIN = 1.0


def _d(c: Column) -> Column:
    return c.cast("double")


def _safe_ln(x: Column) -> Column:
    return F.when(x > 0, F.log(x))


def _bound(estimate: Column, se: Column, sign: float) -> Column:
    return round_half_up(F.exp(_safe_ln(estimate) + F.lit(sign * Z_95) * se), 3)


def prr(a: Column, b: Column, c: Column, d: Column) -> Column:
    A, B, C, D = (_d(x) + CORRECTION for x in (a, b, c, d))
    return round_half_up(F.try_divide(A / (A + B), F.try_divide(C, C + D)), 3)


def prr_se(a: Column, c: Column, n_drug: Column, n_total: Column) -> Column:
    var = (
        F.lit(1.0) / (_d(a) + CORRECTION)
        - F.lit(1.0) / (_d(n_drug) + CORRECTION)
        + F.lit(1.0) / (_d(c) + CORRECTION)
        - F.lit(1.0) / (_d(n_total) - _d(n_drug) + CORRECTION)
    )
    return F.when(var >= 0, F.sqrt(var))


def prr_bounds(prr_rounded: Column, se: Column) -> tuple[Column, Column]:
    return _bound(prr_rounded, se, -1.0), _bound(prr_rounded, se, 1.0)


def ror(a: Column, b: Column, c: Column, d: Column) -> Column:
    A, B, C, D = (_d(x) + CORRECTION for x in (a, b, c, d))
    return round_half_up(F.try_divide(A * D, B * C), 3)


def ror_se(a: Column, b: Column, c: Column, d: Column) -> Column:
    A, B, C, D = (_d(x) + CORRECTION for x in (a, b, c, d))
    return F.sqrt(F.lit(1.0) / A + F.lit(1.0) / B + F.lit(1.0) / C + F.lit(1.0) / D)


def ror_bounds(ror_rounded: Column, se: Column) -> tuple[Column, Column]:
    return _bound(ror_rounded, se, -1.0), _bound(ror_rounded, se, 1.0)


def chi_squared(a: Column, b: Column, c: Column, d: Column, n_drug: Column, n_reaction: Column,
                n_total: Column) -> Column:
    """Pearson chi-squared on the raw cells, no Yates correction; null for a zero denominator."""
    num = _d(n_total) * F.pow(_d(a) * _d(d) - _d(b) * _d(c), 2)
    den = _d(n_drug) * (_d(n_total) - _d(n_drug)) * _d(n_reaction) * (_d(n_total) - _d(n_reaction))
    return round_half_up(F.when(den != 0, num / den), 2)


def prr_signal(prr_value: Column, chi2: Column, a: Column) -> Column:
    return (prr_value >= PRR_MIN) & (chi2 >= CHI_SQUARED_MIN) & (a >= A_MIN)


def ror_signal(ror_lower: Column, a: Column) -> Column:
    return (ror_lower > ROR_LOWER_MIN) & (a >= A_MIN)
