"""Structured Streaming jobs over arriving prediction requests.

* ``dedup_requests`` - each request_id once, across micro-batches and restarts
  (streaming de-duplication with checkpointed state, which can be bounded by
  how long ids are remembered; late requests are kept either way).
* ``quarantine_stream`` - rejected requests with their ordered errors.
* ``valid_stream`` - accepted requests with their typed fields.

``window_batches.start_drift_batches`` adds the rolling distance window, which
continues across micro-batches and restarts. ``jobs.start_scoring`` scores the
requests with the served model and writes events and running totals.

Rows are checked per row before de-duplication, so filters on the outcome
sit above the streaming de-duplication and are not inlined into the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewing.operators import validation as V

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


# Files per micro-batch unless told otherwise: a backlog is taken in bounded
# steps instead of one micro-batch holding everything.
DEFAULT_FILES_PER_TRIGGER = 64


def read_request_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Parquet files of requests arriving in ``path`` as a stream, in bounded micro-batches."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def dedup_requests(stream: DataFrame, remember: str | None = None) -> DataFrame:
    """Each request_id once; copies arriving later (also after a restart) are dropped.

    ``remember``, such as "2 days", is how long an id is kept after it came in;
    without it, ids are kept for ever. The time runs by the clock of the
    micro-batches, not by ``received_at``: a request that comes in long after
    it was received is no copy of another one, so it is never dropped. A copy
    that comes in after its id was forgotten counts as a new request.
    """
    if not remember:
        return stream.dropDuplicates(["request_id"])
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember)
    return arrived.dropDuplicatesWithinWatermark(["request_id"]).drop("_arrived")


def checked_stream(stream: DataFrame, remember: str | None = None) -> DataFrame:
    """Per-row checks, then de-duplication on request_id; only the outcome columns are kept."""
    return dedup_requests(V.check_rows(stream).select("request_id", *V.OUTCOME_COLUMNS), remember)


def quarantine_stream(stream: DataFrame, remember: str | None = None) -> DataFrame:
    """Rejected distinct requests: request_id, received_at, errors."""
    return V.quarantined(checked_stream(stream, remember))


def valid_stream(stream: DataFrame, remember: str | None = None) -> DataFrame:
    return V.valid_features(checked_stream(stream, remember))
