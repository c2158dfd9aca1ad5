"""Learning from served requests: explanations, calibration, feedback rows and retraining, against plain computations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from latewing.operators import calibration
from latewing.operators.scoring import load_term_model
from latewing.plans import catalog, upkeep
from latewing.schema import FEATURES, TARGET


def test_contributions_add_up_to_the_margin(spark, sf0001):
    got = upkeep.explain_predictions(spark, sf0001).toPandas()
    served = catalog.predict_probability(spark, sf0001).toPandas().set_index("request_id")["probability"]
    intercept = load_term_model(catalog.TB.model_terms(spark, sf0001)).intercept
    margins = got.groupby("request_id")["contribution"].sum() + intercept
    assert len(margins) == len(served) and len(got) == 9 * len(served)
    assert (1 / (1 + (-margins).map(math.exp)) - served).abs().max() < 1e-12
    for _, rows in list(got.groupby("request_id"))[:50]:
        ordered = sorted(rows.itertuples(), key=lambda r: (-abs(r.contribution), FEATURES.index(r.feature)))
        assert [r.position for r in ordered] == list(range(1, 10))


def test_pooled_shares_are_the_closest_that_never_fall():
    assert calibration.pooled([(10, 4), (30, 6)]) == [0.25, 0.25]
    rnd = random.Random(1)
    for _ in range(200):
        bands = [(n := rnd.randint(1, 9), rnd.randint(0, n)) for _ in range(rnd.randint(1, 12))]
        mean = lambda a, b: sum(late for _, late in bands[a:b]) / sum(n for n, _ in bands[a:b])
        # The known solution: the highest of the lowest means over stretches around a band.
        want = [max(min(mean(a, b) for b in range(i + 1, len(bands) + 1)) for a in range(i + 1)) for i in range(len(bands))]
        assert calibration.pooled(bands) == pytest.approx(want)


def test_bands_and_corrections(spark, sf0001):
    edges = [b / 100 for b in range(101)] + [0.999999, math.nextafter(0.29, 0)]
    rows = spark.createDataFrame([(p,) for p in edges], "p double")
    want = [min(b, 99) for b in range(101)] + [99, 28]
    assert [r[0] for r in rows.select(calibration.band_of(F.col("p"))).collect()] == want
    table = upkeep.calibrate_probability(spark, sf0001).orderBy("band")
    found = table.collect()
    values = [r["calibrated"] for r in found]
    assert values == sorted(values)
    late = catalog.label_balance(spark, sf0001).where(F.col(TARGET) == 1).first()["rows"]
    assert sum(r["flights"] * r["calibrated"] for r in found) == pytest.approx(late)
    by_band = {r["band"]: r["calibrated"] for r in found}
    for p, value in rows.select("p", calibration.corrected(F.col("p"), table)).collect():
        band = max((b for b in by_band if b / 100 <= p), default=min(by_band))
        assert value == by_band[band]
    assert calibration.learn(catalog.batch_predict_flights(spark, sf0001).limit(0)).count() == 0


def test_feedback_rows_match_live_quality(spark, sf0001):
    got = upkeep.feedback_dataset(spark, sf0001)
    assert got.columns == ["request_id", *FEATURES, TARGET]
    assert got.count() == got.select("request_id").distinct().count()
    assert got.count() == upkeep.live_quality(spark, sf0001).agg(F.sum("labelled")).first()[0]
