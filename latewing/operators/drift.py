"""Point anomalies and rolling distance drift of valid requests.

Drift compares the mean distance of the last ``DRIFT_WINDOW`` valid requests
(the current one included, in request order) with a fixed reference mean:
``score = |mean - 800| / 800`` and drift when ``score >= 0.35``. Until the
window is full the mean and score are null and the flag is false. The 20
distances are summed as integers and divided once, so the edges are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.codes import normalized_code
from latewing.operators.rolling import trailing_sum
from latewing.schema import (
    ANOMALY_DEPARTURE_EARLY,
    ANOMALY_DEPARTURE_LATE,
    ANOMALY_DISTANCE,
    DRIFT_THRESHOLD,
    DRIFT_WINDOW,
    REFERENCE_DISTANCE_MEAN,
)


def anomaly_reasons(distance: Column, departure: Column) -> Column:
    """Ordered list of broken rules, empty (never null) when none holds."""
    return F.array_compact(
        F.array(
            F.when(distance > ANOMALY_DISTANCE, F.lit(f"distance>{ANOMALY_DISTANCE}")),
            F.when(departure < ANOMALY_DEPARTURE_EARLY, F.lit(f"scheduled_departure<{ANOMALY_DEPARTURE_EARLY}")),
            F.when(departure > ANOMALY_DEPARTURE_LATE, F.lit(f"scheduled_departure>{ANOMALY_DEPARTURE_LATE}")),
        )
    )


def with_anomalies(features: DataFrame) -> DataFrame:
    reasons = anomaly_reasons(F.col("DISTANCE"), F.col("SCHEDULED_DEPARTURE"))
    return features.withColumn("anomaly_reasons", reasons).withColumn(
        "anomaly_detected", F.size("anomaly_reasons") > 0
    )


def drift_columns(window_sum: Column, window_rows: Column, size: int = DRIFT_WINDOW) -> list[Column]:
    mean = F.when(window_rows >= size, window_sum.cast("double") / F.lit(float(size)))
    score = F.abs(mean - F.lit(REFERENCE_DISTANCE_MEAN)) / F.lit(REFERENCE_DISTANCE_MEAN)
    return [
        mean.alias("window_mean"),
        score.alias("distance_drift_score"),
        F.coalesce(score >= F.lit(DRIFT_THRESHOLD), F.lit(False)).alias("drift_detected"),
    ]


def with_drift(
    valid: DataFrame,
    keys: list[str] | None = None,
    order_col: str = "request_id",
    size: int = DRIFT_WINDOW,
) -> DataFrame:
    """Add ``window_size``, ``window_mean``, ``distance_drift_score`` and ``drift_detected``.

    ``order_col`` is unique. Only it, the keys and the distance go through the
    window; other columns are joined again afterwards. ``valid`` is read
    several times, so pass stored rows.
    """
    needed = list(dict.fromkeys([order_col, "DISTANCE", *(keys or [])]))
    rolled = trailing_sum(valid.select(*needed), order_col, "DISTANCE", size, keys).select(
        *needed,
        F.col("window_rows").alias("window_size"),
        *drift_columns(F.col("window_sum"), F.col("window_rows"), size),
    )
    if set(valid.columns) <= set(needed):
        return rolled
    return valid.join(rolled.drop(*[c for c in needed if c != order_col]), order_col)


def with_keyed_drift(valid: DataFrame, size: int = DRIFT_WINDOW) -> DataFrame:
    """Drift kept separately per origin airport.

    Valid request rows carry normalised codes, so the key is ORIGIN_AIRPORT
    itself (trimmed and upper-cased again here, which changes nothing for them).
    """
    keyed = valid.withColumn("ORIGIN_AIRPORT", normalized_code(F.col("ORIGIN_AIRPORT")))
    return with_drift(keyed, ["ORIGIN_AIRPORT"], size=size)
