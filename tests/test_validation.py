"""Request validation boundary cases, on bodies built in the test."""

import json

from latewing.operators import validation as V

# A request made up for the test.
BASE = {
    "month": 10,
    "day": 30,
    "day_of_week": 3,
    "airline": "QX",
    "origin_airport": "BOI",
    "destination_airport": "GEG",
    "scheduled_departure": 1455,
    "scheduled_arrival": 1510,
    "distance": 287,
}


def _errors(spark, bodies):
    rows = [(i, None, b if isinstance(b, str) else json.dumps(b, ensure_ascii=False)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    out = V.check_requests(df).select("request_id", "errors", "valid", "AIRLINE", "MONTH").collect()
    return {r["request_id"]: r for r in sorted(out, key=lambda r: r["request_id"])}


def _rules(row):
    return [(e["field"], e["rule"]) for e in row["errors"]]


def test_base_request_is_valid(spark):
    got = _errors(spark, [BASE])
    assert got[0]["valid"] and got[0]["AIRLINE"] == "QX"


def test_one_broken_rule_each(spark):
    cases = {
        ("body", "route"): {"origin_airport": "geg"},
        ("scheduled_arrival", "hhmm"): {"scheduled_arrival": 1575},
        ("day_of_week", "range"): {"day_of_week": 8},
        ("distance", "range"): {"distance": -1},
    }
    got = _errors(spark, [{**BASE, **change} for change in cases.values()])
    assert [_rules(got[i]) for i in range(len(cases))] == [[rule] for rule in cases]


def test_large_and_padded_numbers(spark):
    changes = [{"distance": 1e30}, {"distance": "1" + "0" * 20}, {"distance": 10**45}, {"month": "6\n"}, {"month": " 6"}]
    got = _errors(spark, [{**BASE, **change} for change in changes])
    rules = [_rules(got[i]) for i in range(len(changes))]
    assert rules == [[("distance", "range")]] * 3 + [[("month", "type")]] * 2


def test_last_of_repeated_keys_counts(spark):
    got = _errors(spark, [json.dumps(BASE)[:-1] + ', "month": 13}', '{"month": 13, ' + json.dumps(BASE)[1:]])
    assert _rules(got[0]) == [("month", "range")] and got[1]["valid"] and got[1]["MONTH"] == BASE["month"]


def test_lax_integers(spark):
    cases = [{**BASE, "month": "6"}, {**BASE, "month": 6.0}, {**BASE, "month": 6.5}, {k: v for k, v in BASE.items() if k != "month"},
             {**BASE, "airline": 12}, {**BASE, "distance": True}, {**BASE, "month": "6.0"}, {**BASE, "month": None}]
    got = _errors(spark, cases)
    assert got[0]["valid"] and got[0]["MONTH"] == 6
    assert got[1]["valid"]
    assert _rules(got[2]) == [("month", "type")]
    assert _rules(got[3]) == [("month", "missing")]
    assert _rules(got[4]) == [("airline", "type")]
    assert got[5]["valid"]  # true reads as 1, inside 1..10000
    assert got[6]["valid"] and got[6]["MONTH"] == 6
    assert _rules(got[7]) == [("month", "missing")]


def test_ranges_and_times(spark):
    cases = [
        {**BASE, "scheduled_departure": 0},
        {**BASE, "scheduled_departure": 2359},
        {**BASE, "scheduled_departure": 2400},
        {**BASE, "scheduled_departure": 1260},
        {**BASE, "distance": 0},
        {**BASE, "distance": 10000},
        {**BASE, "distance": 10001},
    ]
    got = _errors(spark, cases)
    assert got[0]["valid"] and got[1]["valid"]
    assert _rules(got[2]) == [("scheduled_departure", "range")]
    assert _rules(got[3]) == [("scheduled_departure", "hhmm")]
    assert _rules(got[4]) == [("distance", "range")]
    assert got[5]["valid"]
    assert _rules(got[6]) == [("distance", "range")]


def test_codes(spark):
    cases = [
        {**BASE, "airline": "A "},
        {**BASE, "airline": "  "},
        {**BASE, "airline": "A-1"},
        {**BASE, "origin_airport": " JFK  "},
        {**BASE, "origin_airport": "jfk", "destination_airport": " JFK"},
        {**BASE, "airline": "éx"},
    ]
    got = _errors(spark, cases)
    assert got[0]["valid"] and got[0]["AIRLINE"] == "A"
    assert _rules(got[1]) == [("airline", "code")]
    assert _rules(got[2]) == [("airline", "code")]
    assert _rules(got[3]) == [("origin_airport", "length")]
    assert _rules(got[4]) == [("body", "route")]
    assert got[5]["valid"] and got[5]["AIRLINE"] == "ÉX"


def test_calendar_and_order(spark):
    cases = [
        {**BASE, "month": 2, "day": 29},
        {**BASE, "month": 2, "day": 30},
        {**BASE, "month": 4, "day": 31},
        {**BASE, "month": 13, "destination_airport": "BOI"},
        {**BASE, "month": 2, "day": 30, "destination_airport": "BOI"},
        {**BASE, "month": 13, "airline": 5, "distance": 0},
    ]
    got = _errors(spark, cases)
    assert got[0]["valid"]
    assert _rules(got[1]) == [("body", "calendar")]
    assert _rules(got[2]) == [("body", "calendar")]
    assert _rules(got[3]) == [("month", "range")]
    assert _rules(got[4]) == [("body", "route")]
    assert _rules(got[5]) == [("month", "range"), ("airline", "type"), ("distance", "range")]


def test_bad_bodies_and_redeliveries(spark):
    # Made-up malformed bodies: empty, truncated and an array.
    cases = ["", '{"month": 6, "day"', "[1, 2]"]
    got = _errors(spark, cases)
    for i in range(3):
        assert _rules(got[i]) == [("body", "json")]
    rows = [(7, None, json.dumps(BASE)), (7, None, json.dumps(BASE))]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    assert V.check_requests(df).count() == 1


def test_json_types(spark):
    bodies = [
        '{"month": 6}',
        '{"month": 6.0}',
        '{"month": 6.5}',
        '{"month": 6e0}',
        '{"month": 100000000000000000000000000000}',
        '{"month": "6"}',
        '{"month": true}',
        '{"month": null}',
        '{"month": [6]}',
        '{"month": {"v": 6}}',
        '{"day": 1}',
    ]
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    fc = V.field_checks(V.check_requests(df)).where("field = 'month'").orderBy("request_id").collect()
    assert [r["json_type"] for r in fc] == [
        "integer", "number", "number", "number", "integer", "string", "boolean", "null", "array", "object", "absent",
    ]
    assert fc[5]["string_value"] == "6" and fc[4]["number_value"] == 1e29
