"""Publishing, model comparison, live quality, drift and the service log against plain computations."""

import json
import math

import pytest
from latewing.operators.scoring import  score
from latewing.plans import catalog, upkeep
from latewing.sources import model_store as MS


def test_latest_model_is_published_and_served(spark, sf0001, tmp_path):
    before = {r["model_id"]: r["terms"] for r in MS.models(catalog.TB.model_terms(spark, sf0001)).collect()}
    after = upkeep.publish_model(spark, sf0001).collect()
    assert {r["model_id"]: r["terms"] for r in after} == before
    assert [r["model_id"] for r in after if r["published"]] == [max(before)]
    store = str(tmp_path / "terms")
    MS.write_terms(catalog.TB.model_terms(spark, sf0001), store)
    assert MS.publish_latest(spark, store) == MS.publish_latest(spark, store) == max(before)
    assert MS.choose_served_model(MS.read_terms(spark, store)).model_id == max(before)
    MS.write_terms(spark.createDataFrame([], MS.TERMS_SCHEMA), str(tmp_path / "none"))
    with pytest.raises(MS.ModelNotFoundError):
        MS.publish_latest(spark, str(tmp_path / "none"))


def test_served_model_compares_as_it_evaluates(spark, sf0001):
    served = catalog.model_roundtrip(spark, sf0001).first()["model_path"]
    rows = {r["model_path"]: r for r in upkeep.compare_saved_models(spark, sf0001).collect()}
    assert tuple(rows[served])[3:] == tuple(catalog.evaluate_job(spark, sf0001).first())
    assert {r["rows"] for r in rows.values()} == {catalog.build_dataset(spark, sf0001).count()}


def test_export_lines_are_split_by_quota(spark, sf0001):
    got = upkeep.prepare_from_csv(spark, sf0001).toPandas()
    lines = catalog.P.labelled_rows(catalog.csv_scan_projected(spark, sf0001), key=None)
    assert len(got) == lines.count() and not got.duplicated(["file_id", "line_no"]).any()
    assert (got["split"] == "test").sum() == math.ceil(0.2 * len(got))


def test_live_quality_matches_plain_join(spark, sf0001):
    got = upkeep.live_quality(spark, sf0001).toPandas().set_index("day")
    scored = catalog.predict_label(spark, sf0001).toPandas().set_index("request_id")["prediction"]
    reports = catalog.TB.read_table(spark, sf0001, "request_outcomes").toPandas().sort_values(["reported_at", "outcome_id"])
    last = reports.groupby("request_id").tail(1).set_index("request_id")
    last = last[(last["CANCELLED"] == 0) & (last["DIVERTED"] == 0) & last["ARRIVAL_DELAY"].notna()]
    both = last.join(scored, how="inner")
    hits = ((both["ARRIVAL_DELAY"] > 15).astype(int) == both["prediction"]).sum()
    assert got["scored"].sum() == len(scored) and got["labelled"].sum() == len(both)
    assert round((got["accuracy"] * got["labelled"]).sum()) == hits


def test_feature_drift_matches_plain_shares(spark, sf0001):
    got = {r["feature"]: r["drift"] for r in upkeep.feature_drift(spark, sf0001).collect()}
    trained = catalog.build_dataset(spark, sf0001).toPandas()
    live = catalog.request_to_features(spark, sf0001).toPandas()
    assert len(got) == 9
    for name, drift in got.items():
        shares = [t[name].value_counts(normalize=True) for t in (trained, live)]
        gap = shares[0].sub(shares[1], fill_value=0).sort_index()
        want = gap.abs().sum() / 2 if gap.index.dtype == object or str(gap.index.dtype).startswith("str") else gap.cumsum().abs().max()
        assert abs(drift - want) < 1e-9, name


def test_service_log_matches_plain_loop(spark, sf0001):
    hours = {}
    for row in catalog.TB.read_table(spark, sf0001, "service_log").dropDuplicates(["log_id"]).toPandas().itertuples():
        try:
            body = json.loads(row.line)
        except (ValueError, TypeError):
            continue
        if isinstance(body, dict) and isinstance(body.get("event"), str):
            hours.setdefault(row.logged_at.floor("h"), []).append((row.log_id, body))
    got = {r["hour"]: r for r in upkeep.service_log_report(spark, sf0001).toPandas().to_dict("records")}
    assert sorted(got) == sorted(hours)
    for hour, found in hours.items():
        done = [(i, b["latency_ms"]) for i, b in sorted(found, key=lambda f: f[0])
                if b["event"] == "prediction_success" and type(b.get("latency_ms")) in (int, float)]
        failed = [b for _, b in found if b["event"] == "internal_server_error"
                  or b["event"] == "http_error" and b.get("status_code", 0) >= 500]
        assert got[hour]["internal_errors"] == len(failed)
        if done:
            ordered = sorted(latency for _, latency in done)
            assert got[hour]["last_latency_ms"] == done[-1][1]
            assert got[hour]["latency_p50_ms"] == ordered[math.ceil(len(ordered) / 2) - 1]
            assert got[hour]["latency_p95_ms"] == ordered[math.ceil(len(ordered) * 95 / 100) - 1]
        else:
            assert math.isnan(got[hour]["last_latency_ms"])
