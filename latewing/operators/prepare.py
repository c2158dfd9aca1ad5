"""Cleaning and labelling of raw flight history.

All operators are narrow column expressions, so Catalyst fuses them into the
Parquet scan: the flag and null filters are pushed down and only the nine
features, the delay and the flags are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.schema import DELAY, FEATURES, LATE_MINUTES, TARGET

KEY = "row_id"
# Bits by which a search for the n-th value narrows its range in one step.
STEP_BITS = 10


def operated(df: DataFrame) -> DataFrame:
    """Keep flights that were neither cancelled nor diverted; a null flag drops the row."""
    return df.where((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))


def complete(df: DataFrame) -> DataFrame:
    """Drop rows missing a feature or the delay; a NaN delay counts as missing."""
    cond = F.col(DELAY).isNotNull() & ~F.isnan(F.col(DELAY))
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def late_label(delay: Column) -> Column:
    """1 when the delay is strictly above the threshold, else 0."""
    return (delay > F.lit(LATE_MINUTES)).cast("int")


def with_label(df: DataFrame) -> DataFrame:
    """Label rows whose delay is known; rows with a null or NaN delay are dropped."""
    known = df.where(F.col(DELAY).isNotNull() & ~F.isnan(F.col(DELAY)))
    return known.withColumn(TARGET, late_label(F.col(DELAY)))


def labelled_rows(df: DataFrame, key: str | None = KEY) -> DataFrame:
    """Operated, complete rows with the nine features and the late label, values as written."""
    out = with_label(complete(operated(df)))
    cols = ([key] if key else []) + FEATURES + [TARGET]
    return out.select(*[F.col(c) for c in cols]).withColumn(TARGET, F.col(TARGET).cast("int"))


def nth_smallest(df: DataFrame, col: str, n: int, most_rows: int = 1 << 20) -> int | None:
    """The n-th smallest value of a unique whole-number column, found without a global sort.

    Values are counted by their leading bits, then only the range that holds
    the n-th one is counted again by the bits that follow, until it has at most
    ``most_rows`` rows to be sorted. Each step reads about a thousandth of the
    range before it, and values far from all others cost one step at most.
    """
    lo, hi, count = df.agg(F.min(col), F.max(col), F.count(col)).first()
    if n <= 0 or not count:
        return None
    if count <= n:
        return hi
    rows, shift = df.select(col).where(F.col(col).isNotNull()), (hi - lo).bit_length()
    while count > most_rows and shift:
        shift = max(0, shift - STEP_BITS)
        leading = F.shiftright(F.col(col).cast("long"), shift)
        counts = rows.groupBy(leading.alias("leading")).count().orderBy("leading")
        for part, count in counts.collect():  # one more than 2 ** STEP_BITS ranges at most
            if n <= count:
                break
            n -= count
        rows = rows.where(F.col(col).between(part << shift, ((part + 1) << shift) - 1))
    return rows.orderBy(col).limit(n).agg(F.max(col)).first()[0]


def head_lines(df: DataFrame, sample_size: int | None, key: str = KEY) -> DataFrame:
    """The first ``sample_size`` lines by ``key`` (all lines when None), before any filter.

    The cut-off key is found first and applied as a plain filter, which the
    Parquet reader pushes down to skip whole row groups.
    """
    if sample_size is None:
        return df
    cutoff = nth_smallest(df.select(key), key, int(sample_size))
    if cutoff is None:
        return df.limit(0)
    return df.where(F.col(key) <= F.lit(cutoff))


def label_counts(labelled: DataFrame) -> DataFrame:
    """Rows per label value."""
    return labelled.groupBy(TARGET).agg(F.count(F.lit(1)).alias("rows"))
