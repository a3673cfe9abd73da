"""Distribution functions as column expressions.

Student's t tail probabilities use the regularised incomplete beta function
of the Apache Commons Math library that ships with Spark, called through
``reflect``; the t quantile is found by bisection inside one SQL
``aggregate``, so both stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonal.functions.numeric import safe_ratio


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    return F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``dof`` degrees of freedom (NULL if undefined)."""
    x = dof / (dof + t * t)
    return F.when(t.isNotNull() & ~F.isnan(t) & (dof > 0), regularized_beta(x, dof / 2, F.lit(0.5)))


def t_quantile(prob: float, dof: Column, iterations: int = 80) -> Column:
    """The ``prob`` quantile (prob > 0.5) of Student's t, by bisection on the beta argument.

    With x = dof / (dof + q^2), P(|T| > q) = I_x(dof/2, 1/2), which rises with x.
    """
    tail = 2.0 * (1.0 - prob)
    half = dof / 2

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        below = regularized_beta(mid, half, F.lit(0.5)) < F.lit(tail)
        return F.struct(F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(below, acc["hi"]).otherwise(mid).alias("hi"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)),
                        F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi")), step)
    x = (found["lo"] + found["hi"]) / 2
    return F.when(dof > 0, F.sqrt(dof * (F.lit(1.0) - x) / x))


def normal_omnibus(n: Column, skew: Column, kurtosis: Column) -> Column:
    """D'Agostino-Pearson K^2: the squares of a skewness and a kurtosis score, summed.

    ``skew`` is m3/m2^1.5 and ``kurtosis`` is m4/m2^2 (3 for a normal sample).
    Both scores are about standard normal for samples of eight or more.
    """
    n = n.cast("double")
    # D'Agostino (1970): variance and excess kurtosis of a normal sample's skewness.
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    excess = 36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = F.sqrt(2 * excess + 4) - 1
    skew_score = F.asinh(skew * F.sqrt((w_squared - 1) / (2 * variance))) / F.sqrt(F.log(w_squared) / 2)
    # Anscombe and Glynn (1983): mean, variance and skewness of its excess kurtosis.
    spread = F.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    lean = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / lean * (2 / lean + F.sqrt(1 + 4 / (lean * lean)))
    standard = (kurtosis - 3 + 6 / (n + 1)) / spread
    ratio = safe_ratio(1 - 2 / freedom, 1 + standard * F.sqrt(2 / (freedom - 4)))
    kurtosis_score = (1 - 2 / (9 * freedom) - F.cbrt(ratio)) * F.sqrt(9 * freedom / 2)
    return skew_score * skew_score + kurtosis_score * kurtosis_score
