"""Correlations between all elements of feature vectors, over the pairs that both have.

Each task adds up products of the elements' values over its vectors as
matrix products; the sums of all tasks are then added per pair.  Values are
taken less the element's mean over all vectors, which keeps the sums exact
enough for elements that vary little.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per pair (a, b), over the vectors that have both: their number, sums, and extremes.
_SUMS = ("n", "sa", "sb", "saa", "sbb", "sab")
_LOWS, _HIGHS = ("lo_a", "lo_b"), ("hi_a", "hi_b")


def _finite(batch: pa.RecordBatch, size: int) -> np.ndarray:
    values = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return np.where(np.isfinite(values), values, np.nan)


def pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
    """The sums of every pair of columns, as matrices; NaN is a missing value."""
    has = ~np.isnan(values)
    x, m = np.where(has, values, 0.0), has.astype(float)
    sums, squares = x.T @ m, (x * x).T @ m
    low, high = np.where(has, values, np.inf), np.where(has, values, -np.inf)
    lows = np.stack([low[h].min(0, initial=np.inf) for h in has.T], 1)
    highs = np.stack([high[h].max(0, initial=-np.inf) for h in has.T], 1)
    return {"n": m.T @ m, "sa": sums, "sb": sums.T, "saa": squares, "sbb": squares.T, "sab": x.T @ x,
            "lo_a": lows, "lo_b": lows.T, "hi_a": highs, "hi_b": highs.T}


def pairwise_correlation(vectors: DataFrame, names: Sequence[str], column: str = "features") -> DataFrame:
    """Pearson's coefficient of every two elements: layer_a, layer_b, pixels, correlation.

    ``column`` holds arrays with one element per name; infinite values count
    as missing.  A pair has a row if at least two vectors have both elements.
    The coefficient is NULL if one of them never varies among these.
    """
    size = len(names)
    finite = lambda i: F.when(F.abs(F.get(column, F.lit(i))) < float("inf"), F.get(column, F.lit(i)))
    centre = np.array([v or 0.0 for v in vectors.agg(*[F.avg(finite(i)) for i in range(size)]).first()])
    first, second = np.triu_indices(size, 1)
    fields = [*_SUMS, *_LOWS, *_HIGHS]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = pair_sums(_finite(batch, size) - centre)
                total = new if total is None else {
                    k: (np.minimum if k in _LOWS else np.maximum if k in _HIGHS else np.add)(total[k], v) for k, v in new.items()}
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                                              *[pa.array(total[k][first, second]) for k in fields]], names=["a", "b", *fields])

    parts = vectors.select(column).mapInArrow(add_up, "a int, b int, " + ", ".join(f"{k} double" for k in fields))
    pairs = parts.groupBy("a", "b").agg(*[(F.min if k in _LOWS else F.max if k in _HIGHS else F.sum)(k).alias(k) for k in fields])
    n, c = F.col("n"), F.col
    spread = F.sqrt((n * c("saa") - c("sa") * c("sa")) * (n * c("sbb") - c("sb") * c("sb")))
    varies = (c("lo_a") < c("hi_a")) & (c("lo_b") < c("hi_b"))
    r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(n * c("sab") - c("sa") * c("sb"), spread))))
    label = F.array(*[F.lit(x) for x in names])
    return pairs.where("n >= 2").select(F.get(label, c("a")).alias("layer_a"), F.get(label, c("b")).alias("layer_b"),
                                        n.cast("long").alias("pixels"), r.alias("correlation"))
