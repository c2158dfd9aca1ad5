"""Monitoring counters, last-value gauges and structured events of a scoring run.

Counters and gauges are one aggregate over the scored and quarantined rows:
``count_if`` for the totals and ``max_by(..., request_id)`` for the values of
the latest scored request, so nothing is sorted and partial aggregation keeps
the shuffle to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewing.schema import DRIFT_WINDOW, ERROR_TYPE, REFERENCE_DISTANCE_MEAN

COUNTERS = [
    "requests_total",
    "predictions_total",
    "validation_errors_total",
    "internal_errors_total",
    "anomalies_total",
    "drift_alerts_total",
]
GAUGES = [
    "last_prediction_probability",
    "last_latency_ms",
    "distance_window_size",
    "distance_window_mean",
    "distance_drift_score",
    "drift_detected",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("errors", ERROR_TYPE),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("feature", T.StringType()),
        T.StructField("window_mean", T.DoubleType()),
        T.StructField("reference_mean", T.DoubleType()),
        T.StructField("drift_score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("anomaly_detected", T.BooleanType()),
        T.StructField("drift_detected", T.BooleanType()),
    ]
)


def outcomes(scored: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per distinct request with its status and the scored values.

    ``scored`` carries request_id, probability, anomaly_detected,
    drift_detected, distance_drift_score and window_mean; ``status`` is
    'scored', 'rejected' or 'error' (a valid request without a prediction).
    """
    s = scored.select(
        "request_id",
        F.when(F.col("probability").isNull() & F.col("delay_risk").isNull(), F.lit("error"))
        .otherwise(F.lit("scored"))
        .alias("status"),
        "probability",
        "anomaly_detected",
        "drift_detected",
        "distance_drift_score",
        "window_mean",
    )
    r = rejected.select(
        "request_id",
        F.lit("rejected").alias("status"),
        F.lit(None).cast("double").alias("probability"),
        F.lit(None).cast("boolean").alias("anomaly_detected"),
        F.lit(None).cast("boolean").alias("drift_detected"),
        F.lit(None).cast("double").alias("distance_drift_score"),
        F.lit(None).cast("double").alias("window_mean"),
    )
    return s.unionByName(r)


def counter_aggs() -> list:
    st = F.col("status")
    return [
        F.count(F.lit(1)).alias("requests_total"),
        F.count_if(st == "scored").alias("predictions_total"),
        F.count_if(st == "rejected").alias("validation_errors_total"),
        F.count_if(st == "error").alias("internal_errors_total"),
        F.count_if((st == "scored") & F.col("anomaly_detected")).alias("anomalies_total"),
        F.count_if((st == "scored") & F.col("drift_detected")).alias("drift_alerts_total"),
    ]


def gauge_aggs() -> list:
    scored = F.col("status") == "scored"
    last = F.struct("request_id", "probability", "window_mean", "distance_drift_score", "drift_detected")
    return [
        F.max_by(last, F.when(scored, F.col("request_id"))).alias("_last"),
        F.count_if(scored).alias("_n_scored"),
    ]


def totals(outcome_rows: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One row of counts and the last scored request, added to the row ``before`` of earlier requests."""
    now = outcome_rows.agg(*counter_aggs(), *gauge_aggs())
    if before is None:
        return now
    return now.unionByName(before).agg(
        *[F.sum(c).alias(c) for c in COUNTERS],
        F.max_by("_last", "_last.request_id").alias("_last"),
        F.sum("_n_scored").alias("_n_scored"),
    )


def report_of(total: DataFrame) -> DataFrame:
    """The six counters and the six gauges of a row of ``totals``."""
    return total.select(
        *[F.col(c).cast("long").alias(c) for c in COUNTERS],
        F.col("_last.probability").alias("last_prediction_probability"),
        F.lit(None).cast("double").alias("last_latency_ms"),
        F.least(F.col("_n_scored"), F.lit(DRIFT_WINDOW)).cast("int").alias("distance_window_size"),
        F.col("_last.window_mean").alias("distance_window_mean"),
        F.col("_last.distance_drift_score").alias("distance_drift_score"),
        F.coalesce(F.col("_last.drift_detected"), F.lit(False)).alias("drift_detected"),
    )


def report(outcome_rows: DataFrame) -> DataFrame:
    """One row with the six counters and the six gauges; empty input gives zeros and nulls."""
    return report_of(totals(outcome_rows))


def counters(outcome_rows: DataFrame) -> DataFrame:
    return report(outcome_rows).select(*COUNTERS)


def gauges(outcome_rows: DataFrame) -> DataFrame:
    return report(outcome_rows).select(*GAUGES)


def _null(name: str):
    return F.lit(None).cast(EVENT_SCHEMA[name].dataType).alias(name)


def scoring_events(scored: DataFrame) -> DataFrame:
    """point_anomaly_detected, drift_detected and prediction_success events of scored rows, in that order."""
    anomaly = F.struct(
        F.lit("point_anomaly_detected").alias("event"),
        F.lit("WARNING").alias("level"),
        _null("errors"),
        F.col("anomaly_reasons").alias("reasons"),
        _null("feature"),
        _null("window_mean"),
        _null("reference_mean"),
        _null("drift_score"),
        _null("prediction"),
        _null("probability"),
        _null("anomaly_detected"),
        _null("drift_detected"),
    )
    drift = F.struct(
        F.lit("drift_detected").alias("event"),
        F.lit("WARNING").alias("level"),
        _null("errors"),
        _null("reasons"),
        F.lit("distance").alias("feature"),
        F.col("window_mean").alias("window_mean"),
        F.lit(REFERENCE_DISTANCE_MEAN).alias("reference_mean"),
        F.col("distance_drift_score").alias("drift_score"),
        _null("prediction"),
        _null("probability"),
        _null("anomaly_detected"),
        _null("drift_detected"),
    )
    success = F.struct(
        F.lit("prediction_success").alias("event"),
        F.lit("INFO").alias("level"),
        _null("errors"),
        _null("reasons"),
        _null("feature"),
        _null("window_mean"),
        _null("reference_mean"),
        _null("drift_score"),
        F.col("delay_risk").cast("int").alias("prediction"),
        F.col("probability").alias("probability"),
        F.col("anomaly_detected").alias("anomaly_detected"),
        F.col("drift_detected").alias("drift_detected"),
    )
    events = F.array_compact(
        F.array(F.when(F.col("anomaly_detected"), anomaly), F.when(F.col("drift_detected"), drift), success)
    )
    return scored.select("request_id", F.inline(events)).select(*EVENT_SCHEMA.fieldNames())


def validation_events(rejected: DataFrame) -> DataFrame:
    """One validation_error event per rejected request."""
    return rejected.select(
        "request_id",
        F.lit("validation_error").alias("event"),
        F.lit("WARNING").alias("level"),
        F.col("errors").alias("errors"),
        *[_null(c) for c in EVENT_SCHEMA.fieldNames()[4:]],
    )


def events(scored: DataFrame, rejected: DataFrame) -> DataFrame:
    return scoring_events(scored).unionByName(validation_events(rejected))


def write_events_json(event_rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines that keep null fields."""
    event_rows.write.mode(mode).option("ignoreNullFields", "false").json(path)
