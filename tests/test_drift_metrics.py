"""Drift window edges, the distributed trailing window and the binary metrics."""

import random

from pyspark.sql import functions as F

from latewing.operators import drift as D
from latewing.operators.rolling import trailing_sum


def _valid(spark, distances, departures=None):
    departures = departures or [1000] * len(distances)
    rows = [(i + 1, d, t) for i, (d, t) in enumerate(zip(distances, departures))]
    return spark.createDataFrame(rows, "request_id long, DISTANCE int, SCHEDULED_DEPARTURE int")


def test_twenty_long_flights_drift(spark):
    out = D.with_drift(_valid(spark, [2475] * 20)).orderBy("request_id").collect()
    assert out[18]["distance_drift_score"] is None and out[18]["drift_detected"] is False
    assert out[19]["distance_drift_score"] == 2.09375 and out[19]["drift_detected"] is True
    assert out[19]["window_size"] == 20


def test_drift_edges_are_exact(spark):
    for total, expect in ((21599, False), (21600, True), (10401, False), (10400, True)):
        ds = [total // 20] * 19
        ds.append(total - sum(ds))
        out = D.with_drift(_valid(spark, ds)).orderBy("request_id").collect()
        assert out[-1]["drift_detected"] is expect, total


def test_anomaly_rules(spark):
    df = _valid(spark, [5000, 5001, 100, 100, 100, 100], [1000, 1000, 299, 300, 2300, 2301])
    out = D.with_anomalies(df).orderBy("request_id").collect()
    assert [r["anomaly_reasons"] for r in out] == [
        [],
        ["distance>5000"],
        ["scheduled_departure<300"],
        [],
        [],
        ["scheduled_departure>2300"],
    ]


def test_trailing_window_matches_brute_force(spark):
    rnd = random.Random(7)
    sizes = {"A": 3000, "B": 17, "C": 400}
    ids = rnd.sample(range(1, 10**6), sum(sizes.values()))
    rows, start = [], 0
    for key, n in sizes.items():
        rows += [(i, key, rnd.randint(1, 9000)) for i in ids[start: start + n]]
        start += n
    df = spark.createDataFrame(rows, "request_id long, k string, DISTANCE int")
    got = trailing_sum(df, "request_id", "DISTANCE", 20, ["k"], rows_per_bucket=100, block=64).collect()
    got = {r["request_id"]: (r["pos"], r["window_sum"]) for r in got}
    for key in ("A", "B", "C"):
        seq = sorted((r for r in rows if r[1] == key), key=lambda r: r[0])
        for i, r in enumerate(seq):
            window = [x[2] for x in seq[max(0, i - 19): i + 1]]
            assert got[r[0]] == (i + 1, sum(window))


def test_monitor_report_on_empty_input(spark):
    from latewing.operators import monitoring as MO

    empty = spark.createDataFrame(
        [], "request_id long, status string, probability double, anomaly_detected boolean, "
        "drift_detected boolean, distance_drift_score double, window_mean double"
    )
    r = MO.report(empty).first()
    assert r["requests_total"] == 0 and r["predictions_total"] == 0
    assert r["last_prediction_probability"] is None and r["distance_window_size"] == 0
    assert r["drift_detected"] is False
    assert F is not None


def test_far_away_id_leaves_the_windows_even(spark):
    rows = [(i, 1) for i in range(2000)] + [(10**12, 1)]
    df = spark.createDataFrame(rows, "request_id long, DISTANCE int")
    got = trailing_sum(df, "request_id", "DISTANCE", 20, rows_per_bucket=100, block=64)
    assert sorted(r["pos"] for r in got.collect()) == list(range(1, 2002))
