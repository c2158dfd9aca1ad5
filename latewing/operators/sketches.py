"""Approximate statistics: distinct counts (HyperLogLog++) and quantiles (Greenwald-Khanna).

Both are single-pass aggregates with bounded per-task state, so they scale
with the data at a fixed memory cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_distinct_per_column(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """One row per column: approximate number of distinct non-null values."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct")) for c in columns])
    return agg.select(F.inline(pairs))


def approx_quantiles(df: DataFrame, value: str, source: str, probs: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """One row per probability: a value whose rank is within n/accuracy of the exact rank."""
    q = df.agg(F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"))
    return q.select(
        F.lit(source).alias("source"),
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("distance"))),
    ).where(F.col("distance").isNotNull())
