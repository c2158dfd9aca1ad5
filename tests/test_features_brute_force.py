"""Feature vectors, one-hot positions and approximate statistics against plain computations."""

import math

import duckdb
import numpy as np

from latewing.plans import catalog
from latewing.plans.reference_sql import reference_sql

NUMERIC = ["MONTH", "DAY", "DAY_OF_WEEK", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DISTANCE"]
CODES = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def _duck(sf_dir):
    con = duckdb.connect()
    for t in ["flight_records", "prediction_requests", "model_terms"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def test_assembled_vectors(spark, sf001):
    con = _duck(sf001)
    labelled = con.execute(reference_sql()["build_dataset"]).df()
    vocab = {c: sorted(labelled[c].unique(), key=lambda s: s.encode("utf-8")) for c in CODES}
    offsets, start = {}, 0
    for c in CODES:
        offsets[c] = start
        start += len(vocab[c])
    stats = {c: (labelled[c].astype(float).mean(), labelled[c].astype(float).std(ddof=0)) for c in NUMERIC}
    got = {r["row_id"]: r for r in catalog.assemble_features(spark, sf001).collect()}
    assert len(got) == len(labelled)
    for row in labelled.sample(n=500, random_state=1).itertuples(index=False):
        r = got[row.row_id]
        want_idx = [offsets[c] + vocab[c].index(getattr(row, c)) for c in CODES] + list(range(start, start + 6))
        assert r["size"] == start + 6 and list(r["indices"]) == want_idx
        want_vals = [1.0, 1.0, 1.0] + [
            (getattr(row, c) - stats[c][0]) / (stats[c][1] or 1.0) for c in NUMERIC
        ]
        assert np.allclose(r["values"], want_vals, atol=1e-9)


def test_one_hot_positions(spark, sf001):
    vocab = {(r["column_name"], r["category"]): r["position"] for r in catalog.category_vocabulary(spark, sf001).collect()}
    sizes = {}
    for (c, _), _p in vocab.items():
        sizes[c] = sizes.get(c, 0) + 1
    feats = {r["request_id"]: r for r in catalog.request_to_features(spark, sf001).collect()}
    rows = catalog.one_hot_encode(spark, sf001).collect()
    assert len(rows) == 3 * len(feats)
    for r in rows:
        code = feats[r["request_id"]][r["column_name"]]
        assert r["position"] == vocab.get((r["column_name"], code))
        assert r["size"] == sizes[r["column_name"]]


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    con = _duck(sf001)
    flights = sorted(con.execute(f"SELECT DISTANCE FROM ({reference_sql()['build_dataset']})").df()["DISTANCE"])
    requests = sorted(r["DISTANCE"] for r in catalog.request_to_features(spark, sf001).collect())
    pops = {"flights": flights, "requests": requests}
    for r in catalog.approx_distance_quantiles(spark, sf001).collect():
        values = pops[r["source"]]
        n = len(values)
        target = math.ceil(r["p"] * n)
        lo = values.index(r["distance"]) + 1
        hi = n - values[::-1].index(r["distance"])
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["source"], r["p"])


def test_approx_cardinality_within_five_percent(spark, sf001):
    con = _duck(sf001)
    sql = reference_sql()["build_dataset"]
    for r in catalog.approx_category_cardinality(spark, sf001).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r['column_name']}) FROM ({sql})").fetchone()[0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact
