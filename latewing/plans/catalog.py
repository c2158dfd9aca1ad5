"""Named entry points: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the input tables (``flight_records``,
``flight_csv_lines``, ``prediction_requests``, ``model_terms`` and
``experiment_configs``, each as ``<name>.parquet``). Entry points that write
tables (jobs, sinks, stream outputs) place them in a new folder under the
session's checkpoint folder (see ``latewing.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewing.operators import drift as D
from latewing.operators import features as FE
from latewing.operators import metrics as ME
from latewing.operators import monitoring as MO
from latewing.operators import prepare as P
from latewing.operators import sketches as SK
from latewing.operators import split as SP
from latewing.operators import validation as V
from latewing.operators.scoring import BROADCAST_TERMS_LIMIT, load_term_model, score
from latewing.operators import training as TR
from latewing.plans import jobs as JB
from latewing.plans.scoring import run_scoring, score_requests_job
from latewing.session import stored, work_dir
from latewing.schema import CATEGORICAL, CODE_FIELDS, INT_FIELDS, TARGET, TIME_FIELDS
from latewing.sources import csv_files as CF
from latewing.sources import csv_lines as CL
from latewing.sources import model_store as MS
from latewing.sources import tables as TB

# ---------------------------------------------------------------- flights


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.labelled_rows(TB.flight_records(spark, base_dir))


def filter_operated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights that were neither cancelled nor diverted."""
    return P.operated(TB.flight_records(spark, base_dir)).select("row_id")


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights with every feature and a known (non-NaN) arrival delay."""
    return P.complete(TB.flight_records(spark, base_dir)).select("row_id")


def label_delayed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late label of every flight whose delay is known."""
    return P.with_label(TB.flight_records(spark, base_dir)).select("row_id", TARGET)


def build_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled rows: operated, complete flights with nine features and the label."""
    return _labelled(spark, base_dir)


def head_sample(spark: SparkSession, base_dir: str, sample_size: int | None = 200_000) -> DataFrame:
    """Labelled rows among the first ``sample_size`` lines of the history."""
    return P.labelled_rows(P.head_lines(TB.flight_records(spark, base_dir), sample_size))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operated flights on time and late."""
    return P.label_counts(_labelled(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Exact 80/20 split of the labelled rows by class."""
    labelled = _labelled(spark, base_dir).select("row_id", TARGET)
    return SP.stratified_split(labelled, seed=seed).select("row_id", TARGET, "split")


def split_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per split and label."""
    return SP.split_counts(stratified_split(spark, base_dir))


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted categories of each code column with their row counts."""
    return FE.category_vocabulary(_labelled(spark, base_dir))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population scale of the six numeric features."""
    return FE.scaler_stats(_labelled(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse feature vector of every labelled row."""
    labelled = _labelled(spark, base_dir)
    vocab = stored(FE.category_vocabulary(labelled))
    scaler = FE.collect_scaler(FE.scaler_stats(labelled))
    return FE.assembled(labelled, vocab, scaler)


def approx_category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct codes per code column."""
    return SK.approx_distinct_per_column(_labelled(spark, base_dir), CATEGORICAL)


# ---------------------------------------------------------------- served model on flights


def _terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.model_terms(spark, base_dir)


def _searched(base_dir: str) -> list[str]:
    path = TB.table_path(base_dir, TB.MODEL_TERMS)
    return [f"{path} (published)", f"{path} (latest)"]


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model chosen for serving: id, path and number of terms."""
    return MS.served_model_summary(_terms(spark, base_dir), _searched(base_dir))


def _backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    model = load_term_model(_terms(spark, base_dir), searched=_searched(base_dir))
    return score(_labelled(spark, base_dir), model)


def batch_predict_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served-model probability and prediction for every labelled flight."""
    return _backtest(spark, base_dir).select("row_id", TARGET, "probability", "prediction")


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """tp, fp, fn, tn of the served model on the labelled flights."""
    return ME.confusion(_backtest(spark, base_dir))


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 of the served model."""
    return ME.binary_metrics(_backtest(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report with accuracy and averages."""
    return ME.classification_report(_backtest(spark, base_dir))


def metrics_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The served model's quality per carrier code as written."""
    return ME.metrics_by(_backtest(spark, base_dir), "AIRLINE")


# ---------------------------------------------------------------- requests


def _checked(spark: SparkSession, base_dir: str, detail: bool = True) -> DataFrame:
    return V.check_requests(TB.prediction_requests(spark, base_dir), detail=detail)


def request_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON type and value of the nine request fields."""
    return V.field_checks(_checked(spark, base_dir)).select("request_id", "field", "json_type", "string_value", "number_value")


def validate_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that are missing or of an unacceptable type."""
    fc = V.field_checks(_checked(spark, base_dir))
    return fc.where(F.col("rule").isin("missing", "type")).select("request_id", "field", "rule")


def validate_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer fields outside their inclusive range."""
    fc = V.field_checks(_checked(spark, base_dir))
    return fc.where(F.col("field").isin(INT_FIELDS) & F.col("type_ok") & ~F.col("range_ok")).select(
        "request_id", "field", F.col("int_value").alias("value")
    )


def validate_code_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length check of code fields holding strings."""
    fc = V.field_checks(_checked(spark, base_dir))
    return fc.where(F.col("field").isin(CODE_FIELDS) & F.col("type_ok")).select(
        "request_id", "field", "length", F.col("length_ok").alias("ok")
    )


def normalize_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised codes of code fields with an acceptable length."""
    fc = V.field_checks(_checked(spark, base_dir))
    return fc.where(F.col("field").isin(CODE_FIELDS) & F.col("length_ok")).select(
        "request_id", "field", "normalized", F.col("code_ok").alias("ok")
    )


def validate_hhmm(spark: SparkSession, base_dir: str) -> DataFrame:
    """HHMM check of in-range scheduled times."""
    fc = V.field_checks(_checked(spark, base_dir))
    return fc.where(F.col("field").isin(TIME_FIELDS) & F.col("range_ok")).select(
        "request_id", "field", F.col("hhmm_ok").alias("ok")
    )


def validate_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-airport check of requests whose fields all pass."""
    return _checked(spark, base_dir).where(F.col("same_route").isNotNull()).select("request_id", "same_route")


def validate_calendar_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar check of requests with good fields and distinct airports."""
    return _checked(spark, base_dir).where(F.col("day_exists").isNotNull()).select("request_id", "day_exists")


def quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected requests with their ordered validation errors, written to a quarantine table."""
    path = f"{work_dir(spark, 'quarantine_invalid')}/quarantine"
    V.quarantined(_checked(spark, base_dir, detail=False)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_to_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid requests as model rows."""
    return V.valid_features(_checked(spark, base_dir, detail=False))


def validation_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected requests per field and rule."""
    return V.error_counts(V.quarantined(_checked(spark, base_dir, detail=False)))


def point_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly flag and reasons of valid requests."""
    return D.with_anomalies(request_to_features(spark, base_dir)).select("request_id", "anomaly_detected", "anomaly_reasons")


def anomaly_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid requests per anomaly rule."""
    pa = point_anomalies(spark, base_dir)
    return pa.select(F.explode("anomaly_reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))


def _distances(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return stored(request_to_features(spark, base_dir).select("request_id", "DISTANCE", *columns))


def rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance of the last 20 valid requests."""
    return D.with_drift(_distances(spark, base_dir)).select("request_id", "window_size", "window_mean")


def drift_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift score and flag of each valid request."""
    return D.with_drift(_distances(spark, base_dir)).select("request_id", "distance_drift_score", "drift_detected")


def keyed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift kept per normalised origin airport."""
    return D.with_keyed_drift(_distances(spark, base_dir, "ORIGIN_AIRPORT")).select(
        "request_id", F.col("ORIGIN_AIRPORT").alias("origin_airport"), "window_mean", "distance_drift_score", "drift_detected"
    )


def drift_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift kept per request channel, as stored."""
    channels = TB.prediction_requests(spark, base_dir).select("request_id", "channel").dropDuplicates(["request_id"])
    valid = request_to_features(spark, base_dir).select("request_id", "DISTANCE").join(channels, "request_id")
    return D.with_drift(stored(valid), ["channel"]).select(
        "request_id", "channel", "window_mean", "distance_drift_score", "drift_detected"
    )


def late_rate_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of late arrivals per origin and destination, codes as written."""
    late = F.count_if(F.col(TARGET) == 1)
    routes = _labelled(spark, base_dir).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    return routes.agg(F.count("*").alias("flights"), late.alias("late_flights")).withColumn(
        "late_rate", F.col("late_flights") / F.col("flights")
    )


def ingest_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between flight and load per carrier, with the share of lines loaded by then."""
    flown = F.try_to_date(F.format_string("%04d-%02d-%02d", "YEAR", "MONTH", "DAY"), "yyyy-MM-dd")
    airline = F.nullif(F.upper(F.regexp_replace("AIRLINE", r"^\s+|\s+$", "")), F.lit(""))
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    lines = TB.flight_records(spark, base_dir).where("YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY IS NOT NULL")
    lags = lines.select(airline.alias("AIRLINE"), F.date_diff(loaded_on, flown).alias("lag_days"))
    counts = lags.where("lag_days IS NOT NULL").groupBy("AIRLINE", "lag_days").agg(F.count("*").alias("lines"))
    carrier = Window.partitionBy("AIRLINE")
    loaded = F.sum("lines").over(carrier.orderBy("lag_days")) / F.sum("lines").over(carrier)
    return counts.withColumn("loaded_share", loaded)


def _served(spark: SparkSession, base_dir: str):
    return load_term_model(_terms(spark, base_dir), searched=_searched(base_dir))


def predict_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served-model prediction of each valid request."""
    return score(request_to_features(spark, base_dir), _served(spark, base_dir)).select("request_id", "prediction")


def predict_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served-model probability of each valid request."""
    return score(request_to_features(spark, base_dir), _served(spark, base_dir)).select("request_id", "probability")


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot positions of valid requests' codes against the training vocabulary."""
    vocab = stored(FE.category_vocabulary(_labelled(spark, base_dir)))
    return FE.one_hot_positions(request_to_features(spark, base_dir), vocab)


def unseen_category_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of valid requests whose code has no category term in the served model.

    One pass: each code column is looked up in the model's category terms, and
    one aggregate counts the misses of all three.
    """
    model = _served(spark, base_dir)
    flagged = request_to_features(spark, base_dir)
    for c in CATEGORICAL:
        lookup = model.categories[c].where(F.col(f"_k_{c}").isNotNull()).select(F.col(f"_k_{c}"), F.lit(True).alias(f"_seen_{c}"))
        lookup = F.broadcast(lookup) if model.category_counts[c] <= BROADCAST_TERMS_LIMIT else lookup
        flagged = flagged.join(lookup, flagged[c] == lookup[f"_k_{c}"], "left").drop(f"_k_{c}")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col(f"_seen_{c}").isNull()).alias(f"_miss_{c}") for c in CATEGORICAL],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("requests").alias("requests"),
                F.col(f"_miss_{c}").alias("unseen"),
            )
            for c in CATEGORICAL
        ]
    )
    out = agg.select(F.inline(rows))
    return out.withColumn("share", ME.ratio(F.col("unseen"), F.col("requests")))


def approx_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distance quantiles of historical flights and of valid requests."""
    flights = SK.approx_quantiles(_labelled(spark, base_dir), "DISTANCE", "flights")
    requests = SK.approx_quantiles(request_to_features(spark, base_dir), "DISTANCE", "requests")
    return flights.unionByName(requests)


# ---------------------------------------------------------------- scoring and monitoring


def _scoring(spark: SparkSession, base_dir: str):
    return run_scoring(TB.prediction_requests(spark, base_dir), _terms(spark, base_dir), _searched(base_dir))


def _scoring_job(spark: SparkSession, base_dir: str, name: str, events: bool = False) -> dict[str, str]:
    return score_requests_job(
        TB.prediction_requests(spark, base_dir),
        _terms(spark, base_dir),
        work_dir(spark, name),
        _searched(base_dir),
        events=events,
    )


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored valid requests with anomaly and drift columns; scored rows and quarantine are written."""
    paths = _scoring_job(spark, base_dir, "score_requests")
    return spark.read.parquet(paths["scored"]).drop("window_mean")


def monitor_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of a scoring run."""
    return MO.counters(_scoring(spark, base_dir).outcomes())


def monitor_gauges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-value gauges of a scoring run."""
    return MO.gauges(_scoring(spark, base_dir).outcomes())


def monitor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters and gauges of a scoring run in one row."""
    return MO.report(_scoring(spark, base_dir).outcomes())


def event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structured monitoring events of a scoring run, written as JSON lines that keep null fields."""
    paths = _scoring_job(spark, base_dir, "event_log", events=True)
    return spark.read.schema(MO.EVENT_SCHEMA).json(paths["events"])


# ---------------------------------------------------------------- CSV exports


def required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each export file's header names each required raw column."""
    return CL.required_presence(TB.csv_lines(spark, base_dir))


def non_empty_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line and data-row counts of each export file; a non-empty file passes."""
    lines = TB.csv_lines(spark, base_dir)
    CL.check_non_empty(lines)
    return CL.line_counts(lines)


def csv_scan_projected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 12 required columns of every data line of complete export files.

    Files lacking required columns give no rows; they are reported, with their
    sorted missing columns, in a ``rejected_files`` table.
    """
    lines = TB.csv_lines(spark, base_dir)
    CL.missing_columns(lines).write.mode("overwrite").parquet(f"{work_dir(spark, 'csv_scan_projected')}/rejected_files")
    return CL.parse_exports(lines)


def profile_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each column of each export file holds: missing, numeric and distinct values."""
    return CL.profile_columns(TB.csv_lines(spark, base_dir))


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the exports into a raw table twice; the second run finds nothing new."""
    work = work_dir(spark, "csv_ingest")
    lines = TB.csv_lines(spark, base_dir)
    raw, ledger = f"{work}/raw", f"{work}/ledger"
    JB.csv_ingest(lines, raw, ledger)
    return JB.csv_ingest(lines, raw, ledger)


def csv_scan_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows written as headered CSV and read back by name."""
    path = f"{work_dir(spark, 'csv_scan_labelled')}/labelled"
    CF.write_labelled_csv(_labelled(spark, base_dir), path)
    return CF.read_labelled_csv(spark, path)


# ---------------------------------------------------------------- jobs


def prepare_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with their split; train and test are written as CSV folders."""
    out = work_dir(spark, "prepare_job")
    return JB.prepare_job(TB.flight_records(spark, base_dir), out)


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test sets written by the preparation, read back with the split from the folder."""
    out = work_dir(spark, "csv_sink")
    JB.prepare_job(TB.flight_records(spark, base_dir), out)
    parts = [JB.read_prepared(spark, out, p).withColumn("split", F.lit(p)) for p in ("train", "test")]
    return parts[0].unionByName(parts[1])


def run_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recorded runs of the experiment configurations: names and parameters, weights normalised."""
    out = work_dir(spark, "run_records")
    JB.prepare_job(TB.flight_records(spark, base_dir), out)
    JB.experiment_sweep(spark, out, TB.experiment_configs(spark, base_dir), out)
    return JB.read_runs(spark, out).select(F.col("model_id").alias("config_id"), "run_name", "c", "max_iter", "class_weight")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configuration and label: rows and training weight."""
    counts = TR.label_counts(_labelled(spark, base_dir))
    return TR.class_weight_table(TB.experiment_configs(spark, base_dir), counts)


def logreg_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the balanced, C=1 regression fitted on all labelled rows."""
    model = TR.train_delay_model(_labelled(spark, base_dir), 1.0, 1000, "balanced")
    return TR.coefficient_rows(model, spark)


def train_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepare, fit on train, score test and record the run (C=1, balanced)."""
    out = work_dir(spark, "train_job")
    JB.prepare_job(TB.flight_records(spark, base_dir), out)
    return JB.train_job(spark, out, out, run_name="train_job")


def experiment_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run per experiment configuration on one split."""
    out = work_dir(spark, "experiment_sweep")
    JB.prepare_job(TB.flight_records(spark, base_dir), out)
    return JB.experiment_sweep(spark, out, TB.experiment_configs(spark, base_dir), out)


def evaluate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served-model metrics on all labelled rows, with the class report written alongside."""
    out = work_dir(spark, "evaluate_job")
    return JB.evaluate_job(_labelled(spark, base_dir), _terms(spark, base_dir), out, _searched(base_dir))


def full_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gates, preparation, training and evaluation in order."""
    out = work_dir(spark, "full_run")
    return JB.full_run(spark, TB.flight_records(spark, base_dir), out)
