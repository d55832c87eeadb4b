"""Statistical functions as Column expressions.

Spark has no error function, so the complementary error function uses the
Chebyshev approximation of Press et al., *Numerical Recipes* (section 6.2),
whose fractional error is below 1.2e-7 everywhere.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the erfc approximation, lowest order first.
ERFC_COEFFICIENTS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)

SQRT2 = math.sqrt(2.0)


def erfc(x: Column) -> Column:
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = F.lit(ERFC_COEFFICIENTS[-1])
    for coef in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = F.lit(coef) + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def normal_cdf(x: Column) -> Column:
    return F.lit(1.0) - erfc(x / F.lit(SQRT2)) / F.lit(2.0)


def two_sided_normal_p(z: Column) -> Column:
    return erfc(F.abs(z) / F.lit(SQRT2))


def chi_square_1df_p(chi_square: Column) -> Column:
    """Upper tail of chi-square with one degree of freedom."""
    return erfc(F.sqrt(chi_square / F.lit(2.0)))


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a configuration constant (driver side)."""
    return NormalDist().inv_cdf(p)
