"""Reports over the flight history and the request channels keep their laws on the stored tables."""

from latewing.plans import catalog


def test_routes_cover_every_labelled_flight(spark, sf001):
    routes = catalog.late_rate_by_route(spark, sf001).toPandas()
    labelled = catalog.build_dataset(spark, sf001).select("ARRIVAL_DELAYED").toPandas()["ARRIVAL_DELAYED"]
    assert routes["flights"].sum() == len(labelled) and routes["late_flights"].sum() == labelled.sum()
    assert (routes["late_rate"] == routes["late_flights"] / routes["flights"]).all()


def test_loaded_share_rises_to_one(spark, sf001):
    lags = catalog.ingest_lag(spark, sf001).toPandas().sort_values(["AIRLINE", "lag_days"])
    for _, carrier in lags.groupby("AIRLINE", dropna=False):
        assert carrier["loaded_share"].is_monotonic_increasing and carrier["loaded_share"].iloc[-1] == 1
        assert abs(carrier["lines"].iloc[0] / carrier["lines"].sum() - carrier["loaded_share"].iloc[0]) < 1e-12


def test_channel_windows_match_a_plain_loop(spark, sf001):
    got = catalog.drift_by_channel(spark, sf001).toPandas().sort_values("request_id")
    valid = catalog.request_to_features(spark, sf001).select("request_id", "DISTANCE").toPandas().set_index("request_id")
    assert sorted(got["request_id"]) == sorted(valid.index)
    for _, rows in got.groupby("channel"):
        means = valid.loc[rows["request_id"], "DISTANCE"].rolling(20).mean().to_numpy()
        assert abs(rows["window_mean"].to_numpy(float) - means)[19:].max() < 1e-9 and rows["window_mean"].isna().sum() == 19
