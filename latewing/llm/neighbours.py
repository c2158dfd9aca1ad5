"""Bringing each row together with the next one in the order of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.ranges import even_bounds, range_of

# A window over so many rows stays in memory.
RANGE_ROWS = 3000
MOST_RANGES = 10_000
LOWEST = -(1 << 63)


def with_next(rows: DataFrame, id_col: str, *carried: str) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row after it by descending id, for the id and each carried column.

    After the last row comes the first, so a single row is its own next one.
    The rows are shuffled once, into ranges of ids of about equal size; the
    highest row of each range also goes to the range above, as the last row's
    next one there. Null ids come last, and rows with equal ids are ordered by
    a hash of the first carried column, then by the others.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))
    keys = rows.select(key.alias("key"))
    count = keys.count()
    if not count:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in (id_col, *carried)])
    ranges = max(1, min(MOST_RANGES, count // RANGE_ROWS))
    # These are keys that occur; each is the highest of its range.
    bounds = sorted({keys.agg(F.max("key")).first()[0], *even_bounds(keys, "key", ranges)})
    own = F.col("_range")
    homes = F.when(F.get(F.lit(bounds), own) == F.col("_key"), F.array(own, F.pmod(own + 1, F.lit(len(bounds))))).otherwise(F.array(own))
    dealt = rows.withColumn("_key", key).withColumn("_range", range_of(F.col("_key"), bounds))
    dealt = dealt.select("*", F.posexplode(homes).alias("_guest", "_home"))
    order = Window.partitionBy("_home").orderBy("_guest", F.desc("_key"), *[F.xxhash64(c) for c in carried[:1]], *carried[1:])
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in (id_col, *carried)]
    return dealt.select(*rows.columns, "_guest", *following).where("_guest = 0").drop("_guest")
