"""Poverty labels from predicted income or predicted probability, and the normal CDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def per_capita_label(prediction: Column, persons: Column, line: Column, inclusive: bool = False) -> Column:
    """1 when exp(prediction) / persons is under the line (``<=`` if inclusive), else 0.

    A NULL prediction, person count or line gives NULL (no ``otherwise`` branch).
    """
    per_person = F.exp(prediction) / persons
    poor = per_person <= line if inclusive else per_person < line
    return F.when(poor, F.lit(1)).when(~poor, F.lit(0)).cast("int")


def probability_label(probability: Column, cutoff: float = 0.5, inclusive: bool = False) -> Column:
    """1 when the probability passes the cutoff (``>=`` if inclusive, ``>`` otherwise).

    NaN is treated as NULL, and NULL gives NULL.
    """
    p = F.when(F.isnan(probability), F.lit(None).cast("double")).otherwise(probability)
    hit = p >= F.lit(cutoff) if inclusive else p > F.lit(cutoff)
    return F.when(hit, F.lit(1)).when(~hit, F.lit(0)).cast("int")


def erfc(x: Column) -> Column:
    """Complementary error function, evaluated in the JVM by commons-math."""
    return F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           x.cast("double")).cast("double")


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x) = erfc(-x / sqrt 2) / 2."""
    return erfc(-x / F.lit(2.0 ** 0.5)) / F.lit(2.0)


def two_sided_normal_p(z: Column) -> Column:
    """2 (1 - Phi(|z|)) = erfc(|z| / sqrt 2), accurate in the far tail."""
    return erfc(F.abs(z) / F.lit(2.0 ** 0.5))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta I_x(a, b), evaluated in the JVM by commons-math."""
    return F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                           x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def two_sided_t_p(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value: I_{df/(df+t^2)}(df/2, 1/2)."""
    return regularized_beta(df / (df + t * t), df / F.lit(2.0), F.lit(0.5))
