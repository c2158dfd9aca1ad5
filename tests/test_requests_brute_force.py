"""Validation, drift and scoring of the stored request table against a plain-Python re-implementation."""

import calendar
import json
import math
import re
from collections import deque

import pyarrow.parquet as pq
import pytest

from latewing.plans import catalog

FIELDS = ["month", "day", "day_of_week", "airline", "origin_airport", "destination_airport",
          "scheduled_departure", "scheduled_arrival", "distance"]
CODES = {"airline": (2, 5), "origin_airport": (3, 5), "destination_airport": (3, 5)}
RANGES = {"month": (1, 12), "day": (1, 31), "day_of_week": (1, 7), "scheduled_departure": (0, 2359),
          "scheduled_arrival": (0, 2359), "distance": (1, 10000)}
NUMBER_TEXT = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _as_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == math.floor(v) else None
    if isinstance(v, str) and NUMBER_TEXT.fullmatch(v):
        f = float(v)
        return int(f) if f == math.floor(f) else None
    return None


def validate(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return [("body", "json")], None
    if not isinstance(obj, dict):
        return [("body", "json")], None
    errors, values = [], {}
    for f in FIELDS:
        if f not in obj or obj[f] is None:
            errors.append((f, "missing"))
            continue
        v = obj[f]
        if f in CODES:
            if not isinstance(v, str):
                errors.append((f, "type"))
                continue
            lo, hi = CODES[f]
            if not lo <= len(v) <= hi:
                errors.append((f, "length"))
                continue
            norm = v.strip(SPACE).upper()
            if not (norm and all(ch.isalpha() or ch.isnumeric() for ch in norm)):
                errors.append((f, "code"))
                continue
            values[f] = norm
        else:
            iv = _as_int(v)
            if iv is None:
                errors.append((f, "type"))
                continue
            lo, hi = RANGES[f]
            if not lo <= iv <= hi:
                errors.append((f, "range"))
                continue
            if f.startswith("scheduled_") and iv % 100 >= 60:
                errors.append((f, "hhmm"))
                continue
            values[f] = iv
    if errors:
        return errors, None
    if values["origin_airport"] == values["destination_airport"]:
        return [("body", "route")], None
    if values["day"] > calendar.monthrange(2024, values["month"])[1]:
        return [("body", "calendar")], None
    return [], values


@pytest.fixture(scope="module")
def expected(sf001):
    table = pq.read_table(f"{sf001}/prediction_requests.parquet", columns=["request_id", "body"]).to_pylist()
    bodies = {}
    for r in table:
        bodies.setdefault(r["request_id"], r["body"])
    out = {rid: validate(body) for rid, body in bodies.items()}
    return out


def test_quarantine_matches(spark, sf001, expected):
    got = {r["request_id"]: [(e["field"], e["rule"]) for e in r["errors"]]
           for r in catalog.quarantine_invalid(spark, sf001).collect()}
    want = {rid: errs for rid, (errs, _) in expected.items() if errs}
    assert got == want


def test_features_and_drift_match(spark, sf001, expected):
    feats = {r["request_id"]: r for r in catalog.request_to_features(spark, sf001).collect()}
    valid = sorted(rid for rid, (errs, _) in expected.items() if not errs)
    assert sorted(feats) == valid
    for rid in valid:
        values = expected[rid][1]
        assert feats[rid]["AIRLINE"] == values["airline"] and feats[rid]["DISTANCE"] == values["distance"]
    drift = {r["request_id"]: r for r in catalog.drift_score(spark, sf001).collect()}
    window = deque(maxlen=20)
    for rid in valid:
        window.append(expected[rid][1]["distance"])
        if len(window) < 20:
            assert drift[rid]["distance_drift_score"] is None and drift[rid]["drift_detected"] is False
        else:
            score = abs(sum(window) / 20 - 800.0) / 800.0
            assert drift[rid]["distance_drift_score"] == pytest.approx(score, abs=1e-12)
            assert drift[rid]["drift_detected"] is (score >= 0.35)
