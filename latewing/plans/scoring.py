"""Batch scoring of a table of prediction requests.

Plan: de-duplicate requests on ``request_id`` -> validate (column
expressions) -> split into quarantine and valid rows -> point anomalies ->
rolling drift (distributed trailing window in request order) -> margin from
the served model's terms (broadcast lookups) -> scored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators import drift as D
from latewing.operators import monitoring as M
from latewing.operators import validation as V
from latewing.operators.scoring import TermModel, load_term_model, score
from latewing.session import checkpoint_root


@dataclass
class ScoringRun:
    """The pieces of one scoring run.

    ``detail`` holds every valid request with its features, anomaly and
    drift columns, ``probability`` and ``prediction``; ``rejected`` holds
    the quarantined requests with their errors.
    """

    checked: DataFrame
    detail: DataFrame
    rejected: DataFrame
    model: TermModel

    @property
    def scored(self) -> DataFrame:
        return scored_columns(self.detail, self.model.model_path)

    def outcomes(self) -> DataFrame:
        return M.outcomes(self.detail.withColumn("delay_risk", F.col("prediction")), self.rejected)

    def events(self) -> DataFrame:
        return M.events(self.detail.withColumn("delay_risk", F.col("prediction")), self.rejected)

    def release(self) -> None:
        """Drop any cached blocks of the checked table."""
        self.checked.unpersist()


def scored_columns(detail: DataFrame, model_path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The response columns of scored requests (plus any ``extra`` columns of ``detail``)."""
    return detail.select(
        "request_id",
        (F.col("prediction") == 1).alias("arrival_delayed"),
        F.col("prediction").cast("int").alias("delay_risk"),
        "probability",
        F.lit(model_path).alias("model_path"),
        "anomaly_detected",
        "anomaly_reasons",
        "drift_detected",
        "distance_drift_score",
        *extra,
    )


def run_scoring(requests: DataFrame, terms: DataFrame, searched: list[str] | None = None) -> ScoringRun:
    """Validate, flag, drift-check and score requests; fails before any work when no model exists."""
    model = load_term_model(terms, searched=searched)
    # Written once to the shared checkpoint folder: both the scored and the
    # quarantined branches read it, and no executor memory stays pinned.
    checkpoint_root(requests.sparkSession)
    checked = V.check_requests(requests, detail=False).checkpoint(eager=True)
    valid = V.valid_features(checked)
    detail = score(D.with_drift(D.with_anomalies(valid)), model)
    return ScoringRun(checked, detail, V.quarantined(checked), model)


def score_requests_job(
    requests: DataFrame,
    terms: DataFrame,
    out_dir: str,
    searched: list[str] | None = None,
    events: bool = False,
) -> dict[str, str]:
    """Score a request table and write its outputs; fails before any work when no model exists.

    Writes ``<out_dir>/scored`` (response columns plus ``window_mean``, so
    gauges can be rebuilt from it), ``<out_dir>/quarantine`` (rejected
    requests with their errors) and, when asked, ``<out_dir>/events`` (JSON
    lines keeping null fields). Returns the written paths by name.
    """
    run = run_scoring(requests, terms, searched)
    paths = {"scored": f"{out_dir}/scored", "quarantine": f"{out_dir}/quarantine"}
    try:
        run.rejected.write.mode("overwrite").parquet(paths["quarantine"])
        detail = run.detail.checkpoint() if events else run.detail
        scored_columns(detail, run.model.model_path, extra=("window_mean",)).write.mode("overwrite").parquet(
            paths["scored"]
        )
        if events:
            paths["events"] = f"{out_dir}/events"
            M.write_events_json(
                M.events(detail.withColumn("delay_risk", F.col("prediction")), run.rejected), paths["events"]
            )
    finally:
        run.release()
    return paths
