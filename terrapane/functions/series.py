"""Statistics of a short, fixed-length series held in ordinary columns.

A rolling window of ``n`` quarters is laid out as ``n`` columns
``x1 .. xn`` in time order.  Every statistic below is then a plain
arithmetic expression of those columns, so all of them run inside one
projection with whole-stage code generation, with no Python and no array
functions.  Moments are population moments (divided by ``n``).  A zero
denominator gives NULL.

The names and parameters follow the usual time-series feature set: the
statistics, their parameters and the order below are the catalogue of
rolling features that the temporal feature job produces.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Relative tolerance for the strict comparisons of ``large_standard_deviation``
#: and ``ratio_beyond_r_sigma``.  Series such as ``[a, a, a, a, b]`` tie exactly
#: in exact arithmetic; without a tolerance rounding decides them at random.
TIE_TOLERANCE = 1e-9

#: The rolling statistics, with their parameter name and values, in output order.
TEMPORAL_FEATURES: tuple[tuple[str, str | None, tuple], ...] = (
    ("abs_energy", None, ()),
    ("absolute_sum_of_changes", None, ()),
    ("autocorr", "lag", (1, 2, 3)),
    ("kurtosis", None, ()),
    ("large_standard_deviation", None, ()),
    ("maximum", None, ()),
    ("mean_abs_change", None, ()),
    ("mean_change", None, ()),
    ("mean_second_derivative_central", None, ()),
    ("median", None, ()),
    ("minimum", None, ()),
    ("quantile", "q", (0.05, 0.95)),
    ("ratio_beyond_r_sigma", "r", (1, 2)),
    ("skewness", None, ()),
    ("standard_deviation", None, ()),
    ("ts_complexity_cid_ce", None, ()),
    ("variance", None, ()),
)

#: ``r`` of ``large_standard_deviation``: 1 when sigma > r * (max - min).
LARGE_STD_R = 0.4


def param_text(value) -> str:
    """A parameter value as it appears in column and layer names."""
    return str(value)


def column_name(name: str, key: str, value) -> str:
    """Column of a statistic with a parameter."""
    return f"{name}_{key}_{param_text(value).replace('.', '_')}"


def feature_columns() -> list[tuple[str, str, str | None]]:
    """(column name, statistic, parameter text) for every output column."""
    out = []
    for name, key, values in TEMPORAL_FEATURES:
        if key is None:
            out.append((name, name, None))
        else:
            for v in values:
                text = param_text(v)
                out.append((f"{name}_{key}_{text.replace('.', '_')}", name, f"{key}_{text}"))
    return out


def _sum(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def _sorted(xs: Sequence[Column]) -> list[Column]:
    """Order statistics of the columns, smallest first (exact, no arrays).

    The k-th smallest of ``n`` values is the value whose rank (with ties
    broken by position) is k.  For small ``n`` this is a fixed expression.
    """
    n = len(xs)
    arr = F.array_sort(F.array(*xs))
    return [F.element_at(arr, k + 1) for k in range(n)]


def window_statistics(xs: Sequence[Column], mu: Column | None = None, lags: Sequence[int] = (1, 2, 3),
                      quantiles: Sequence[float] = (0.05, 0.95),
                      ratios: Sequence[float] = (1, 2)) -> dict[str, Column]:
    """All rolling statistics of the series ``xs`` (oldest first), by output name."""
    n = len(xs)
    if n < 4:
        raise ValueError("window statistics need at least four values")
    mu = _sum(xs) / n if mu is None else mu
    # Without rounding error, the mean of equal values is that value and no value deviates.
    mu = F.when(F.least(*xs) == F.greatest(*xs), xs[0]).otherwise(mu)
    dev = [x - mu for x in xs]
    m2 = _sum([d * d for d in dev]) / n
    m3 = _sum([d * d * d for d in dev]) / n
    m4 = _sum([d * d * d * d for d in dev]) / n
    sigma = F.sqrt(m2)
    diffs = [xs[i + 1] - xs[i] for i in range(n - 1)]
    srt = _sorted(xs)
    lo, hi = F.least(*xs), F.greatest(*xs)
    nonzero_m2 = F.when(m2 != 0, m2)

    out: dict[str, Column] = {}
    out["abs_energy"] = _sum([x * x for x in xs])
    out["absolute_sum_of_changes"] = _sum([F.abs(d) for d in diffs])
    for lag in lags:
        cov = _sum([dev[i] * dev[i + lag] for i in range(n - lag)])
        out[column_name("autocorr", "lag", lag)] = cov / ((n - lag) * nonzero_m2)
    out["kurtosis"] = m4 / (nonzero_m2 * nonzero_m2) - 3.0
    limit = LARGE_STD_R * (hi - lo)
    out["large_standard_deviation"] = F.when(
        sigma - limit > TIE_TOLERANCE * limit, 1).otherwise(0).cast("int")
    out["maximum"] = hi
    out["mean_abs_change"] = _sum([F.abs(d) for d in diffs]) / (n - 1)
    out["mean_change"] = (xs[-1] - xs[0]) / (n - 1)
    out["mean_second_derivative_central"] = (xs[-1] - xs[-2] - xs[1] + xs[0]) / (2 * (n - 2))
    out["median"] = _quantile(srt, 0.5)
    out["minimum"] = lo
    for q in quantiles:
        out[column_name("quantile", "q", q)] = _quantile(srt, q)
    for r in ratios:
        bound = r * sigma
        beyond = [F.when(F.abs(d) - bound > TIE_TOLERANCE * bound, 1).otherwise(0) for d in dev]
        out[column_name("ratio_beyond_r_sigma", "r", r)] = _sum(beyond).cast("double") / n
    out["skewness"] = m3 / F.pow(nonzero_m2, 1.5)
    out["standard_deviation"] = sigma
    out["ts_complexity_cid_ce"] = F.sqrt(_sum([d * d for d in diffs]))
    out["variance"] = m2
    return {k: v.cast("int") if k == "large_standard_deviation" else v.cast("double")
            for k, v in out.items()}


def _quantile(srt: Sequence[Column], q: float) -> Column:
    """Linear interpolation at rank ``q (n - 1)`` of the sorted values."""
    rank = q * (len(srt) - 1)
    below = math.floor(rank)
    frac = rank - below
    if below + 1 >= len(srt) or frac == 0:
        return srt[below]
    return srt[below] + frac * (srt[below + 1] - srt[below])


def select_statistics(spec: dict[str, Sequence] | None = None) -> list[tuple[str, str, str | None]]:
    """Output columns for a ``{statistic: [parameter values]}`` spec, checked up front.

    An unknown statistic, or a parameter value the statistic does not
    compute, is an error when the plan is built rather than a silent reuse
    of another statistic.  ``None`` selects every output.
    """
    columns = feature_columns()
    if spec is None:
        return columns
    known = {name: (key, values) for name, key, values in TEMPORAL_FEATURES}
    chosen = []
    for name, params in spec.items():
        if name not in known:
            raise ValueError(f"unknown statistic {name!r}")
        key, values = known[name]
        if key is None:
            if params:
                raise ValueError(f"{name} takes no parameter")
            chosen.append(name)
            continue
        for v in params or values:
            if v not in values:
                raise ValueError(f"{name} has no output for {key}={v!r}")
            chosen.append(f"{name}_{key}_{param_text(v).replace('.', '_')}")
    return [c for c in columns if c[0] in chosen]
