"""Cleaning, labelling, head sample and the exact stratified split on small built tables."""

import pytest
from pyspark.sql import functions as F

from latewing.operators import prepare as P
from latewing.schema import TARGET

RAW = (
    "row_id long, MONTH int, DAY int, DAY_OF_WEEK int, AIRLINE string, ORIGIN_AIRPORT string, "
    "DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, SCHEDULED_ARRIVAL int, DISTANCE int, "
    "ARRIVAL_DELAY double, CANCELLED int, DIVERTED int"
)

# Flights made up for the test: one row for each reason to drop a flight, between rows that stay.
MIXED = [
    (11, 3, 9, 6, "QQ", "BOS", "SEA", 615, 955, 2496, 61.0, 0, 0),
    (12, 3, 9, 6, "QQ", "SEA", "BOS", 1045, 1920, 2496, None, 1, 0),
    (13, 7, 30, 2, "VX", "DEN", "PHX", 2210, 2305, 602, -12.0, 0, 0),
    (14, 7, 30, 2, "VX", "PHX", "DEN", 720, 1010, 602, 18.0, 0, 1),
    (15, 11, 2, 6, "HA", "HNL", "OGG", 1330, 1409, 100, None, 0, 0),
    (16, 11, 2, 6, "HA", None, "HNL", 1500, 1540, 100, 3.0, 0, 0),
    (17, 12, 24, 2, "QQ", "BOS", "DEN", 5, 310, 1754, 16.0, 0, 0),
]


def test_unusable_flights_are_dropped(spark):
    df = P.labelled_rows(spark.createDataFrame(MIXED, RAW))
    assert {r["row_id"]: r[TARGET] for r in df.collect()} == {11: 1, 13: 0, 17: 1}


def test_label_boundary_and_nan(spark):
    rows = [
        (1, 1, 1, 1, "AA", "JFK", "LAX", 800, 1100, 100, 15.0, 0, 0),
        (2, 1, 1, 1, "AA", "JFK", "LAX", 800, 1100, 100, 15.5, 0, 0),
        (3, 1, 1, 1, "AA", "JFK", "LAX", 800, 1100, 100, float("nan"), 0, 0),
        (4, 1, 1, 1, "AA", "JFK", "LAX", 800, 1100, 100, 40.0, None, 0),
        (5, 1, 1, 1, "", " ", "LAX", 800, 1100, 100, -3.0, 0, 0),
    ]
    df = P.labelled_rows(spark.createDataFrame(rows, RAW))
    got = {r["row_id"]: r[TARGET] for r in df.collect()}
    # 15 is on time, 15.5 late, NaN dropped, null flag dropped, blank codes are values.
    assert got == {1: 0, 2: 1, 5: 0}


def test_limit_comes_before_filter(spark):
    df = spark.createDataFrame(MIXED, RAW)
    head = P.labelled_rows(P.head_lines(df, 5))
    assert sorted(r["row_id"] for r in head.collect()) == [11, 13]
    assert P.head_lines(df, None).count() == len(MIXED)
    assert P.head_lines(df, 100).count() == len(MIXED)


def test_nth_smallest_across_buckets(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    for n in (1, 17, 2500, 4999, 5000):
        assert P.nth_smallest(df, "k", n, most_rows=100) == (n - 1) * 7 + 3


def _forty(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(40)]
    return spark.createDataFrame(rows, f"row_id long, {TARGET} int")


def test_nth_smallest_among_far_away_values(spark):
    values = [-(2**63), *range(-500, 500), 10**15, *range(10**15 + 5, 10**15 + 900), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "k long").repartition(4)
    for most in (1, 50):
        for n in (1, 2, 700, 1001, 1002, 1500, len(values) - 1, len(values), len(values) + 5):
            assert P.nth_smallest(df, "k", n, most_rows=most) == values[min(n, len(values)) - 1]
    assert P.nth_smallest(df, "k", 0) is None and P.nth_smallest(df.limit(0), "k", 3) is None
