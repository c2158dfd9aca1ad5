"""Correcting probabilities so that they match how often flights are late.

Predictions are counted in bands of probability. The corrected value of a band
is the share of late flights there, averaged with neighbouring bands wherever
that share would fall as the probability rises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.schema import TARGET

BANDS = 100


def band_of(probability: Column) -> Column:
    """The band from 0 to 99 whose lower bound is the highest that ``probability`` reaches."""
    near = F.floor(probability * BANDS)
    # The product is rounded, so the bounds themselves decide.
    exact = near - (probability < near / BANDS).cast("int") + (probability >= (near + 1) / BANDS).cast("int")
    return F.least(exact, F.lit(BANDS - 1)).cast("int")


def pooled(bands: list[tuple[int, int]]) -> list[float]:
    """For bands of ``(flights, late flights)``, the closest shares that never fall from one band to the next."""
    pools: list[list[int]] = []  # flights, late flights and number of bands
    for flights, late in bands:
        pools.append([flights, late, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [late / flights for flights, late, count in pools for _ in range(count)]


def learn(scored: DataFrame) -> DataFrame:
    """The correction for rows with a ``probability`` and their label, one row per band that holds any."""
    found = scored.groupBy(band_of(F.col("probability")).alias("band")).agg(
        F.count("*").alias("flights"), F.avg("probability").alias("mean"), F.sum(F.col(TARGET).cast("long")).alias("late")
    )
    rows = found.where("band IS NOT NULL").orderBy("band").collect()  # a hundred at most
    values = pooled([(r["flights"], r["late"]) for r in rows])
    data = [(r["band"], r["flights"], r["mean"], r["late"] / r["flights"], value) for r, value in zip(rows, values)]
    schema = "band int, flights long, mean_probability double, late_share double, calibrated double"
    return scored.sparkSession.createDataFrame(data, schema)


def corrected(probability: Column, correction: DataFrame) -> Column:
    """``probability`` after a correction that ``learn`` gave; bands that it lacks take the value of the next lower one."""
    known = {r["band"]: r["calibrated"] for r in correction.collect()}
    if not known:
        return probability
    values, last = [], known[min(known)]
    for band in range(BANDS):
        last = known.get(band, last)
        values.append(last)
    return F.get(F.lit(values), band_of(probability))
