"""Statistical patterns: discrete quantiles, moments, intervals, entropy and concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def discrete_quantile(col: str, p: float) -> Column:
    """Smallest value v with at least a fraction ``p`` of the group's non-null values <= v.

    Spark's ``percentile_disc`` keeps a map of value counts per group and merges it across
    tasks, so memory grows with distinct values, not rows.
    """
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def moments(col: str) -> list[Column]:
    """Mean, population and sample variance, skewness and excess kurtosis in one stable pass.

    Spark merges per-task central-moment partials (Chan et al.), so no large sums of powers
    are formed; skewness and kurtosis use population moments, null when the variance is zero.
    """
    x = F.col(col)
    return [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.var_pop(x).alias("var_pop"),
        F.var_samp(x).alias("var_samp"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
    ]


def linear_fit(x: str, y: str) -> list[Column]:
    """Sample covariance, Pearson correlation and the least-squares line ``y = a + b x``.

    Correlation, slope and intercept are null where x or y is constant.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    own_x, own_y = F.when(both, F.col(x)).cast("double"), F.when(both, F.col(y)).cast("double")
    var_x, var_y = F.nullif(F.var_pop(own_x), F.lit(0.0)), F.nullif(F.var_pop(own_y), F.lit(0.0))
    corr = F.covar_pop(x, y) / F.sqrt(var_x * var_y)
    slope = corr * F.sqrt(var_y / var_x)
    return [
        F.count(F.when(both, 1)).alias("n"),
        F.covar_samp(x, y).alias("covar_samp"),
        corr.alias("corr"),
        slope.alias("slope"),
        (F.avg(own_y) - slope * F.avg(own_x)).alias("intercept"),
    ]


def wilson_interval(successes: Column, trials: Column, z: float = 1.96) -> tuple[Column, Column, Column]:
    """Rate and Wilson score interval bounds for a binomial proportion."""
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    center = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    return p, center - half, center + half


def poisson1(u: Column, max_k: int = 12) -> Column:
    """Inverse-CDF draw from Poisson(1) for a uniform ``u`` (bootstrap resampling weights)."""
    import math

    cdf = 0.0
    expr = None
    for k in range(max_k + 1):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u <= F.lit(cdf), F.lit(k)) if expr is None else expr.when(u <= F.lit(cdf), F.lit(k))
    return expr.otherwise(F.lit(max_k + 1))
