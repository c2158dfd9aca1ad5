"""Starting the streaming jobs with checkpointed, exactly-once file sinks.

Every query has its own checkpoint folder (progress, de-duplication and
window state). Append sinks use Spark's file sink, whose commit log makes
replays after a failure or restart write nothing twice. The scoring job
writes each micro-batch to folders of its own, which a replay rewrites.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewing.operators import drift as D
from latewing.operators import monitoring as MO
from latewing.operators import validation as V
from latewing.operators.scoring import load_term_model, score
from latewing.plans.scoring import scored_columns
from latewing.streaming import requests as R
from latewing.streaming.window_batches import BatchFolders, DriftTails, batch_folder


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start queries with ``partitions`` state-store partitions.

    A query fixes its number of state partitions at its first start (it is
    kept in the checkpoint), from the session's shuffle-partition setting;
    this sets that value only while queries are being started.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_append(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partitions: int | None = None, **options
) -> StreamingQuery:
    """Append a stream to a file sink."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    with state_partitions(df.sparkSession, partitions):
        return writer.start(path)


@dataclass
class ScoringSinks:
    """Output folders of a scoring stream and its checkpoint folder; each micro-batch has a folder in each."""

    scored: str
    quarantine: str
    events: str
    totals: str
    checkpoint: str


def start_scoring(
    stream: DataFrame,
    terms: DataFrame,
    sinks: ScoringSinks,
    keys: list[str] | None = None,
    remember: str | None = None,
    events: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Score requests as they arrive; fails before starting when no model exists.

    Every micro-batch is checked and de-duplicated once, then written as scored
    rows (with ``window_mean``), rejected requests, running totals and, if
    asked, events. A micro-batch that is replayed after a failure rewrites its
    own folders, so nothing counts twice. ``remember`` bounds how long
    request ids are kept to tell copies apart (see ``dedup_requests``).
    """
    model = load_term_model(terms)
    tails, totals = DriftTails(f"{sinks.checkpoint}/drift_tail", keys), BatchFolders(sinks.totals)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        valid = D.with_anomalies(V.valid_features(batch))
        drifted = tails.continue_drift(valid, batch_id)
        detail = score(drifted, model).withColumn("delay_risk", F.col("prediction")).persist()
        rejected = V.quarantined(batch)
        before = totals.read(spark, [batch_id - 1]).drop("batch_id") if batch_id else None
        outputs = {
            sinks.scored: scored_columns(detail, model.model_path, extra=("window_mean",)),
            sinks.quarantine: rejected,
        }
        try:
            for path, rows in outputs.items():
                rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))
            totals.write(MO.totals(MO.outcomes(detail, rejected), before), batch_id)
            if events:
                MO.write_events_json(MO.events(detail, rejected), batch_folder(sinks.events, batch_id))
            # A replay of this micro-batch reads the totals of the one before.
            totals.remove_before(spark, batch_id - 1)
            tails.remove_unneeded(spark, batch_id)
        finally:
            detail.unpersist()
            batch.unpersist()

    writer = R.checked_stream(stream, remember).writeStream.option("checkpointLocation", sinks.checkpoint)
    with state_partitions(stream.sparkSession, partitions):
        return writer.foreachBatch(process).start()


def running_report(spark: SparkSession, sinks: ScoringSinks) -> DataFrame:
    """Counters and gauges over all requests of the stream so far, in one row."""
    totals = BatchFolders(sinks.totals)
    return MO.report_of(totals.read(spark, totals.ids(spark)[-1:]))
