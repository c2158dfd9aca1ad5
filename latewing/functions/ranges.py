"""Cutting the values of a column into ranges, and finding the range that a value falls in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items that a sketch keeps; with so many, ranks are off by about 0.02 % of the rows, whatever their number.
SKETCH_ITEMS = 16_384


def even_bounds(rows: DataFrame, column: str, ranges: int) -> list[int]:
    """Values of a whole-number column that cut its rows into ``ranges`` of about equal size, ascending.

    They come from a sketch of fixed size that the tasks build and merge, so
    memory is the same for any number of rows. There are fewer where values
    repeat, and none for a table without values.
    """
    shares = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    sketch = rows.agg(F.kll_sketch_agg_bigint(column, SKETCH_ITEMS).alias("sketch"), F.count(column).alias("n"))
    if ranges < 2:
        return []
    found = sketch.where("n > 0").select(F.kll_sketch_get_quantile_bigint("sketch", shares)).first()
    return sorted(set(found[0])) if found else []


def range_of(value: Column, bounds: list) -> Column:
    """Number of ``bounds`` (ascending) below ``value``, found by halving."""
    steps, size = [], 1
    while size <= len(bounds):
        steps.insert(0, size)
        size *= 2
    if not steps:
        return F.lit(0)
    table = F.lit(bounds)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) < value, at + step).otherwise(at),
    )
