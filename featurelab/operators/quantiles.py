"""Exact and approximate quantiles of small-domain integer values.

``histogram_quantiles`` keeps one count per value (for example 24 hours) per
group, combined partially before the shuffle, so its state is fixed-size
however many observations a group holds.  The quantile at level q is the
smallest value v with at least q x n observations <= v: an observed value,
never interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_suffix(q: float) -> str:
    return str(int(round(q * 100)))


def counts_array(value: Column, n_bins: int) -> Column:
    """Aggregate expression: array of per-value counts for values 0..n_bins-1."""
    return F.array(*[F.sum(F.when(value == b, 1).otherwise(0)).cast("bigint") for b in range(n_bins)])


def quantile_from_counts(counts: Column, q: float) -> Column:
    """Smallest index whose cumulative count reaches q x total; null when empty."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)
    cumulative = F.transform(counts, lambda x, i: F.aggregate(F.slice(counts, 1, i + 1),
                                                              F.lit(0).cast("bigint"), lambda a, y: a + y))
    reached = F.transform(cumulative, lambda c: c >= F.lit(q) * total)
    return F.when(total > 0, (F.array_position(reached, True) - 1).cast("int"))


def histogram_quantiles(df: DataFrame, keys: Sequence[str], value: str, n_bins: int,
                        levels: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles of integer ``value`` in [0, n_bins) per group of ``keys``."""
    hist = df.groupBy(*keys).agg(counts_array(F.col(value), n_bins).alias("_counts"))
    return hist.select(*keys, *[quantile_from_counts(F.col("_counts"), q).alias(n)
                                for q, n in zip(levels, names)])
