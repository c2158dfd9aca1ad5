"""Trailing count windows ("the last N rows, including this one") without a single-task window.

A plain ``Window.orderBy(order).rowsBetween(-(N-1), 0)`` with no partition
key moves every row into one task. Instead:

1. rows are counted in range buckets of the order column (per key), a small
   table whose running sums give each bucket's offset;
2. ``pos`` = bucket offset + row number within the bucket (a window per
   bucket, so the ranking is spread over many tasks, hot keys included);
3. rows are cut into blocks of ``block`` consecutive positions and the last
   N-1 rows of each block are copied into the next block;
4. the trailing frame runs per block, and the copies are dropped.

Every step is a shuffle on a key with many values, so the work spreads over
the cluster however skewed the keys are. The result equals the global frame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.ranges import even_bounds, range_of

# Bucket tables above this many rows are joined with a shuffle instead of a broadcast.
BROADCAST_ROWS_LIMIT = 2_000_000
# Smaller tables are cut into so many buckets too, so their ranking also runs in several tasks.
LEAST_BUCKETS = 8


def trailing_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    size: int,
    keys: list[str] | None = None,
    rows_per_bucket: int = 1 << 20,
    block: int = 1 << 16,
) -> DataFrame:
    """Add ``pos`` (1-based position within the key), ``window_rows`` and ``window_sum``.

    ``window_sum`` sums ``value_col`` over the last ``size`` rows of the key
    up to and including the current one; ``window_rows`` is how many rows that
    frame holds (``least(pos, size)``). ``order_col`` holds whole numbers, unique within a key.
    ``df`` is read three times (bounds, bucket counts, rows), so pass stored rows.
    """
    keys = list(keys or [])
    block = max(block, size)
    stats = df.agg(F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return (
            df.withColumn("pos", F.lit(None).cast("long"))
            .withColumn("window_rows", F.lit(None).cast("int"))
            .withColumn("window_sum", F.lit(None).cast("long"))
        )
    # Bounds at even shares of the rows, so that gaps in the order leave no bucket overfull.
    buckets = max(LEAST_BUCKETS, math.ceil(stats["n"] / rows_per_bucket))
    bounds = even_bounds(df, order_col, buckets)
    with_bucket = df.withColumn("_bucket", range_of(F.col(order_col), bounds).cast("long"))

    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    if offsets.count() <= BROADCAST_ROWS_LIMIT:
        offsets = F.broadcast(offsets)

    # Null keys are a key of their own.
    offsets = offsets.withColumnsRenamed({k: f"_of_{k}" for k in [*keys, "_bucket"]})
    same_bucket = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_bucket"]]
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    positioned = (
        with_bucket.join(offsets, same_bucket)
        .withColumn("pos", F.col("_offset") + F.row_number().over(in_bucket))
        .drop("_offset", "_bucket", *[f"_of_{k}" for k in [*keys, "_bucket"]])
    )

    # Each row belongs to block (pos-1) div block; the last size-1 rows of a block are also copied forward.
    idx = F.col("pos") - 1
    own = F.floor(idx / F.lit(block)).cast("long")
    carry = (idx % block) >= (block - (size - 1))
    targets = F.when(carry, F.array(own, own + 1)).otherwise(F.array(own))
    spread = positioned.withColumn("_own", own).withColumn("_block", F.explode(targets))
    frame = Window.partitionBy(*keys, "_block").orderBy("pos").rowsBetween(-(size - 1), 0)
    windowed = (
        spread.withColumn("window_sum", F.sum(F.col(value_col).cast("long")).over(frame))
        .where(F.col("_block") == F.col("_own"))
        .withColumn("window_rows", F.least(F.col("pos"), F.lit(size)).cast("int"))
        .drop("_own", "_block")
    )
    return windowed
