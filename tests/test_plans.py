"""Physical-plan properties of the batch queries.

* no Python evaluation (UDFs, pandas functions) in batch plans;
* every window without a partition key reads an aggregate, never raw rows;
* the large flight scan is pruned and its filters are pushed down.
"""

import pytest

from latewing.plans import catalog

BATCH = [
    "head_sample",
    "stratified_split",
    "split_class_counts",
    "batch_predict_flights",
    "metrics_by_airline",
    "classification_report",
    "csv_scan_projected",
    "quarantine_invalid",
    "drift_score",
    "keyed_drift",
    "score_requests",
    "monitor_report",
    "event_log",
    "unseen_category_rate",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _reads_raw_rows(node) -> bool:
    """True when a leaf scan is reachable without passing an aggregate."""
    if "Aggregate" in node.nodeName():
        return False
    kids = _children(node)
    if not kids:
        return "Scan" in node.nodeName()
    return any(_reads_raw_rows(k) for k in kids)


def unpartitioned_windows(df) -> list:
    plan = df._jdf.queryExecution().sparkPlan()
    return [n for n in _walk(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


@pytest.mark.parametrize("name", BATCH)
def test_batch_plans(name, spark, sf0001):
    df = getattr(catalog, name)(spark, sf0001)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), name
    for window in unpartitioned_windows(df):
        assert not any(_reads_raw_rows(child) for child in _children(window)), name


def test_window_check_sees_unpartitioned_windows(spark, sf0001):
    # The drift plan holds one window without a key, over the bucket counts.
    assert len(unpartitioned_windows(catalog.drift_score(spark, sf0001))) >= 1


def test_flight_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(catalog.label_balance(spark, sf0001))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "TAIL_NUMBER" not in scan and "ingested_at" not in scan
    assert "PushedFilters: [" in scan and "EqualTo(CANCELLED,0)" in scan
