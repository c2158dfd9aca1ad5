"""Streaming drift and quarantine on request files built in the test, across two batches and a restart."""

import json
import random

import pytest

from latewing.operators import drift as D
from latewing.operators import monitoring as MO
from latewing.operators import validation as V
from latewing.plans.scoring import run_scoring
from latewing.sources import tables as TB
from latewing.streaming import jobs as SJ
from latewing.streaming import requests as R
from latewing.streaming import window_batches as WB
from latewing.streaming.window_batches import drift_batch, start_drift_batches


def _bodies(n, seed=11):
    """Request bodies made up for the test, with lower-case and padded codes and anomalous values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        body = {
            "month": rnd.randint(1, 12),
            "day": rnd.randint(1, 28),
            "day_of_week": rnd.randint(1, 7),
            "airline": rnd.choice(["AA", "dl", " UA "]),
            "origin_airport": rnd.choice(["JFK", "lax", "ORD", " kqx"]),
            "destination_airport": "SFO",
            "scheduled_departure": rnd.choice([100, 930, 1230, 2330, 1260]),
            "scheduled_arrival": 1500,
            "distance": rnd.choice([300, 800, 2475, 6000]),
        }
        rows.append((i, json.dumps(body)))
    return rows


def _write(spark, rows, path):
    df = spark.createDataFrame(
        [(i, None, None, "web", None, b) for i, b in rows],
        "request_id long, received_at timestamp, sent_at timestamp, channel string, user_agent string, body string",
    )
    df.coalesce(1).write.mode("overwrite").parquet(path)


def _run(spark, tmp_path, start):
    """Two deliveries with a restart between them; returns the requests as a batch table."""
    rows = _bodies(300)
    staged = tmp_path / "staged"
    # The second repeats five requests of the first (redeliveries).
    _write(spark, rows[:150], str(staged / "a"))
    _write(spark, rows[150:] + rows[10:15], str(staged / "b"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for part in ("a", "b"):
        for f in (staged / part).glob("*.parquet"):
            f.rename(inbox / f"{part}-{f.name}")
        with SJ.state_partitions(spark, 4):
            q = start(R.read_request_stream(spark, str(inbox), max_files_per_trigger=1))
        q.processAllAvailable()
        q.stop()
    return spark.createDataFrame([(i, None, b) for i, b in rows], "request_id long, received_at timestamp, body string")


@pytest.mark.parametrize("keys", [None, ["ORIGIN_AIRPORT"]])
def test_drift_stream_equals_batch(spark, tmp_path, keys):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    batch = _run(spark, tmp_path, lambda s: start_drift_batches(R.valid_stream(s), out, ckpt, keys))
    want = D.with_drift(V.valid_features(V.check_requests(batch)), keys)
    cols = ["request_id", "ORIGIN_AIRPORT", "window_size", "window_mean", "drift_detected"]
    assert sorted(spark.read.parquet(out).select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_scoring_stream_equals_batch(spark, tmp_path, sf0001):
    terms = TB.model_terms(spark, sf0001)
    sinks = SJ.ScoringSinks(*[str(tmp_path / name) for name in ("scored", "rejected", "events", "totals", "ckpt")])
    batch = _run(spark, tmp_path, lambda s: SJ.start_scoring(s, terms, sinks))
    want = run_scoring(batch, terms)
    pairs = [
        (spark.read.parquet(sinks.scored), want.scored),
        (spark.read.parquet(sinks.quarantine), want.rejected),
        (spark.read.schema(MO.EVENT_SCHEMA).json(sinks.events), want.events()),
        (SJ.running_report(spark, sinks), MO.report(want.outcomes())),
    ]
    for got, expected in pairs:
        rows = got.select(*expected.columns)
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, expected.collect()))


def test_quarantine_stream_equals_batch(spark, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    batch = _run(spark, tmp_path, lambda s: SJ.start_append(R.quarantine_stream(s), out, ckpt))
    want = V.quarantined(V.check_requests(batch)).select("request_id", "errors")
    assert sorted(spark.read.parquet(out).select("request_id", "errors").collect()) == sorted(want.collect())


def test_late_request_is_scored_on_arrival(spark):
    rows = lambda *ids: spark.createDataFrame([(i, 100 * i) for i in ids], "request_id long, DISTANCE int")
    _, tail = drift_batch(rows(1, 2, 4), None, size=3)
    out, _ = drift_batch(rows(3, 5), tail, size=3)
    # The window of request 3 holds 2, 4 and 3; that of 5 holds 4, 3 and 5.
    assert {r["request_id"]: r["window_mean"] for r in out.collect()} == {3: 300.0, 5: 400.0}


def test_tails_are_written_for_active_keys_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(WB, "SNAPSHOT_BATCHES", 4)
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 9000), rnd.choice(["A", "B", None]) if i > 300 else f"K{i % 100}") for i in range(1, 601)]
    schema = "request_id long, DISTANCE int, ORIGIN_AIRPORT string"
    want = {tuple(r) for r in D.with_drift(spark.createDataFrame(rows, schema), ["ORIGIN_AIRPORT"]).select("request_id", "window_size", "window_mean").collect()}
    got, tails = set(), WB.DriftTails(str(tmp_path), ["ORIGIN_AIRPORT"])
    for batch_id in range(11):
        if batch_id == 6:  # a restart, which also repeats the last micro-batch
            tails = WB.DriftTails(str(tmp_path), ["ORIGIN_AIRPORT"])
        for again in range(1 + (batch_id in (4, 5))):
            part = [r for r in rows if (r[0] - 1) // 55 == batch_id]
            drifted = tails.continue_drift(spark.createDataFrame(part, schema), batch_id)
            found = {tuple(r) for r in drifted.select("request_id", "window_size", "window_mean").collect()}
            written = tails.changed.read(spark, [batch_id]).select("ORIGIN_AIRPORT").distinct().count()
            assert written == len({r[2] for r in part})
        tails.remove_unneeded(spark, batch_id)
        got |= found
    assert got == want
    assert tails.full.ids(spark)[-1] == 8 and [i for i in tails.changed.ids(spark) if i >= 6] == [9, 10]


def test_report_reads_the_newest_totals(spark, tmp_path, sf0001):
    terms = TB.model_terms(spark, sf0001)
    sinks = SJ.ScoringSinks(*[str(tmp_path / name) for name in ("scored", "rejected", "events", "totals", "ckpt")])
    rows = _bodies(60)
    for i in range(6):
        _write(spark, rows[10 * i : 10 * i + 10], str(tmp_path / "inbox" / f"{i}"))
    query = SJ.start_scoring(R.read_request_stream(spark, str(tmp_path / "inbox" / "*"), 1), terms, sinks, events=False, partitions=2)
    query.processAllAvailable()
    query.stop()
    assert SJ.running_report(spark, sinks).first()["requests_total"] == 60
    left = WB.BatchFolders(sinks.totals).ids(spark)
    assert len(left) == 2 and left[-1] >= 5
