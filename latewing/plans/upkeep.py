"""Keeping the delay model in service: new data, candidate models, publishing, live quality and drift.

Each entry point takes ``(spark, base_dir)`` like those of ``latewing.plans.catalog``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.functions import json_fields as J
from latewing.operators import calibration
from latewing.operators import metrics as ME
from latewing.operators import prepare as P
from latewing.operators import validation as V
from latewing.operators.scoring import explained, load_term_model, score
from latewing.plans import jobs as JB
from latewing.schema import CATEGORICAL, FEATURES, NUMERIC, TARGET
from latewing.session import work_dir
from latewing.sources import model_store as MS
from latewing.sources import tables as TB


def prepare_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test sets from raw export files; files lacking columns are reported and left out."""
    return JB.prepare_exports(TB.csv_lines(spark, base_dir), work_dir(spark, "prepare_from_csv"))


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, how a model trained on all earlier months does on its flights."""
    return JB.monthly_backtest(P.labelled_rows(TB.flight_records(spark, base_dir)))


def compare_saved_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every saved model on the same labelled flights; each one's metrics and report are written."""
    terms = TB.model_terms(spark, base_dir)
    paths = [r["model_path"] for r in terms.select("model_path").distinct().collect()]  # one row per model
    if not paths:
        raise MS.ModelNotFoundError(f"no saved model in {TB.table_path(base_dir, TB.MODEL_TERMS)}")
    labelled = P.labelled_rows(TB.flight_records(spark, base_dir))
    return JB.compare_terms(labelled, terms, paths, work_dir(spark, "compare_saved_models"))


def publish_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the latest model in a copy of the model store; the models as they stand afterwards."""
    store = f"{work_dir(spark, 'publish_model')}/model_terms"
    MS.write_terms(TB.model_terms(spark, base_dir), store)
    MS.publish_latest(spark, store)
    return MS.models(MS.read_terms(spark, store))


def _reported_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label of every request whose last report gives one."""
    reports = TB.read_table(spark, base_dir, "request_outcomes").groupBy("request_id").agg(
        F.max_by(F.struct("ARRIVAL_DELAY", "CANCELLED", "DIVERTED"), F.struct("reported_at", "outcome_id")).alias("last")
    )
    return P.with_label(P.operated(reports.select("request_id", "last.*"))).select("request_id", TARGET)


def live_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how the served model's predictions compare with what the flights did by their last report."""
    checked = V.check_requests(TB.prediction_requests(spark, base_dir), detail=False).where("valid")
    scored = score(checked, load_term_model(TB.model_terms(spark, base_dir)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    labels = _reported_labels(spark, base_dir)
    days = scored.select("request_id", day.alias("day"), "prediction").join(labels, "request_id", "left").groupBy("day")
    counts = days.agg(F.count("*").alias("scored"), F.count(TARGET).alias("labelled"), *ME.confusion_aggs())
    return counts.select("day", "scored", "labelled", *ME.metric_columns())


def feedback_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """New training rows: valid requests with the label that the last report on their flight gives."""
    requests = V.valid_features(V.check_requests(TB.prediction_requests(spark, base_dir), detail=False))
    return requests.join(_reported_labels(spark, base_dir), "request_id").select("request_id", *FEATURES, TARGET)


def retrain_with_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The served model and one retrained with reported outcomes, judged on the newest requests."""
    store, terms = f"{work_dir(spark, 'retrain_with_outcomes')}/models", TB.model_terms(spark, base_dir)
    MS.write_terms(terms, store)
    history = P.labelled_rows(TB.flight_records(spark, base_dir))
    return JB.retrain(feedback_dataset(spark, base_dir), history, MS.read_terms(spark, store), store)


def explain_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feature adds to the served model's margin of every valid request, strongest first."""
    requests = V.valid_features(V.check_requests(TB.prediction_requests(spark, base_dir), detail=False))
    return explained(requests, load_term_model(TB.model_terms(spark, base_dir)), "request_id")


def calibrate_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The correction of the served probabilities, learnt from all labelled flights and stored for scoring runs."""
    path = f"{work_dir(spark, 'calibrate_probability')}/correction"
    flights = P.labelled_rows(TB.flight_records(spark, base_dir))
    calibration.learn(score(flights, load_term_model(TB.model_terms(spark, base_dir)))).write.parquet(path)
    return spark.read.parquet(path)


def _values(rows: DataFrame, live: bool) -> DataFrame:
    """One row per feature and value, numbers and codes in columns of their own."""
    numbers = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("number"), F.lit(None).cast("string").alias("code")) for c in NUMERIC]
    codes = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("int").alias("number"), F.col(c).alias("code")) for c in CATEGORICAL]
    return rows.select(F.inline(F.array(*numbers, *codes)), F.lit(live).alias("live"))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between training rows and valid requests per feature, from 0 (equal) to 1.

    Numbers: the largest gap between the two cumulative distributions. Codes:
    half the summed differences of their shares. Null when either side is empty.
    """
    trained = _values(P.labelled_rows(TB.flight_records(spark, base_dir)), live=False)
    requests = V.check_requests(TB.prediction_requests(spark, base_dir), detail=False)
    both = trained.unionByName(_values(V.valid_features(requests), live=True))
    counts = both.groupBy("feature", "number", "code").agg(
        F.count_if("live").alias("requests"), F.count_if(~F.col("live")).alias("trained")
    )
    feature = Window.partitionBy("feature")

    def gap(over) -> Column:
        """Difference of the two shares of rows that ``over`` takes from each side's counts."""
        shares = [F.try_divide(over(side), F.sum(side).over(feature)) for side in ("requests", "trained")]
        return F.abs(shares[0] - shares[1])

    gaps = counts.select(
        "feature", gap(F.col).alias("share_gap"), gap(lambda side: F.sum(side).over(feature.orderBy("number"))).alias("rank_gap")
    )
    drift = F.when(F.col("feature").isin(CATEGORICAL), F.sum("share_gap") / 2).otherwise(F.max("rank_gap"))
    return gaps.groupBy("feature").agg(drift.alias("drift"))


def service_log_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts and latency per hour, from the JSON lines that the service logged."""
    J.keep_last_of_repeated_keys(spark)
    log = TB.read_table(spark, base_dir, "service_log").dropDuplicates(["log_id"])
    body = log.withColumn("body", J.parsed_body(F.col("line"))).where(J.is_object(F.col("line"), F.col("body")))

    def field(name: str, types: str, cast: str) -> Column:
        value = J.field_variant(F.col("body"), name)
        return F.when(J.variant_type(value).rlike(types), F.try_variant_get("body", f"$.{name}", cast))

    number = "INT|DECIMAL|FLOAT|DOUBLE"
    events = body.select(
        "log_id",
        F.timestamp_seconds(F.floor(F.unix_seconds("logged_at") / 3600) * 3600).alias("hour"),
        field("event", "^STRING$", "string").alias("event"),
        field("status_code", f"^[A-Z]*({number})", "double").alias("status"),
        field("latency_ms", f"^[A-Z]*({number})", "double").alias("latency"),
    ).where("event IS NOT NULL")
    served = events.withColumn("latency", F.expr("IF(event = 'prediction_success', latency, NULL)"))
    return served.groupBy("hour").agg(
        F.expr("count_if(event = 'prediction_success')").alias("predictions"),
        F.expr("count_if(event = 'validation_error')").alias("validation_errors"),
        F.expr("count_if(event = 'internal_server_error' OR (event = 'http_error' AND status >= 500))").alias("internal_errors"),
        F.expr("count_if(event = 'point_anomaly_detected')").alias("anomalies"),
        F.expr("count_if(event = 'drift_detected')").alias("drift_alerts"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").alias("latency_p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency)").alias("latency_p95_ms"),
        F.max_by("latency", F.expr("IF(latency IS NULL, NULL, log_id)")).alias("last_latency_ms"),
    )
