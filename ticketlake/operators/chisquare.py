"""Upper-tail probability of the chi-square distribution, for the demand tests.

The statistic itself is computed with Spark aggregates; only the final p-value of each (small)
result row goes through this vectorised pandas function.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300


def _lower_series(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x) by its power series (good for x < a + 1)."""
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_fraction(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by Lentz's continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper_tail(stat: float | None, dof: float | None) -> float | None:
    """P(X > stat) for X chi-square with ``dof`` degrees of freedom; None when dof <= 0 or missing."""
    if stat is None or dof is None or (isinstance(stat, float) and math.isnan(stat)) or dof <= 0:
        return None
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _lower_series(a, x))
    return _upper_fraction(a, x)


@pandas_udf(T.DoubleType())
def _chi2_sf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi2_upper_tail(None if pd.isna(s) else float(s), None if pd.isna(d) else float(d)) for s, d in zip(stat, dof)],
        dtype="float64",
    )


def chi2_p_value(stat: Column, dof: Column) -> Column:
    """Column of upper-tail chi-square probabilities; NULL when dof is 0."""
    return F.when(dof > 0, _chi2_sf(stat.cast("double"), dof.cast("double")))
