"""Requests that come in long after others, with request ids remembered for a limited time."""

import time
from datetime import datetime, timedelta

from latewing.streaming import jobs, requests


def _deliver(spark, tmp_path, name, rows):
    schema = "request_id long, received_at timestamp, sent_at timestamp, channel string, user_agent string, body string"
    table = spark.createDataFrame([(i, at, None, "web", None, "{}") for i, at in rows], schema)
    table.coalesce(1).write.parquet(str(tmp_path / "staged" / name))
    (tmp_path / "inbox").mkdir(exist_ok=True)
    for file in (tmp_path / "staged" / name).glob("*.parquet"):
        file.rename(tmp_path / "inbox" / f"{name}-{file.name}")


def _take_in(spark, tmp_path, remember):
    """Run the stream over what is new; returns the ids kept in its state."""
    rejected = requests.quarantine_stream(requests.read_request_stream(spark, str(tmp_path / "inbox")), remember)
    query = jobs.start_append(rejected, str(tmp_path / "out"), str(tmp_path / "checkpoint"), partitions=2)
    query.processAllAvailable()
    kept = query.lastProgress["stateOperators"][0]["numRowsTotal"] if query.lastProgress else None
    query.stop()
    return kept


def test_late_requests_are_kept_and_copies_dropped(spark, tmp_path):
    now = datetime(2024, 7, 20)
    late = now - timedelta(days=15)
    _deliver(spark, tmp_path, "a", [(1, now), (2, now), (3, None)])
    _take_in(spark, tmp_path, "1 hour")
    _deliver(spark, tmp_path, "b", [(4, late), (1, now), (3, None), (4, late), (5, now)])
    _take_in(spark, tmp_path, "1 hour")
    _deliver(spark, tmp_path, "c", [(6, late), (4, late)])
    _take_in(spark, tmp_path, "1 hour")
    found = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r["request_id"] for r in found.collect()) == [1, 2, 3, 4, 5, 6]


def test_ids_are_forgotten(spark, tmp_path):
    now = datetime(2024, 7, 20)
    for k, name in enumerate("abc"):
        _deliver(spark, tmp_path, name, [(10 * k + i, now) for i in range(10)])
        kept = _take_in(spark, tmp_path, "1 second")
        time.sleep(1.5)
    assert kept <= 20
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30
