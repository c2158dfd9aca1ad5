"""Rolling drift over a stream, computed on the whole cluster within each micro-batch.

Each micro-batch (already de-duplicated and validated) is joined with the tails
carried from earlier ones - the last ``size - 1`` distances of each of its keys -
and the batch trailing-window operator (``operators.rolling``) runs over both.
Outputs and tails are written per batch id, so a replayed micro-batch rewrites
its own folders and reads the same earlier tails: exactly once, with no task
that holds a whole key.

Only the tails of keys that a micro-batch holds are written. Now and then the
newest tails of all keys are brought together in a snapshot, so that few
folders are read; what no replay can need is removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewing.operators import drift as D
from latewing.operators.rolling import trailing_sum
from latewing.schema import DRIFT_WINDOW
from latewing.sources.small_files import file_names, remove_folder

# Micro-batches after which the newest tails of all keys are written together.
SNAPSHOT_BATCHES = 32


def drift_batch(
    valid: DataFrame, tail: DataFrame | None, keys: list[str] | None = None, size: int = DRIFT_WINDOW
) -> tuple[DataFrame, DataFrame]:
    """Drift of one micro-batch's valid rows given the carried tail; returns (rows with drift, new tail).

    ``valid`` holds request_id, DISTANCE, the keys and any other columns, which
    are kept. A tail holds the keys, DISTANCE and ``ago``, 1 for a key's last
    row. Carried rows come before all new ones, so a request that comes late is
    scored on arrival.
    """
    keys = list(keys or [])
    rows = valid.select("request_id", "DISTANCE", *keys, F.col("request_id").alias("_order"))
    if tail is not None:
        first = valid.agg(F.min("request_id")).first()[0] or 0
        carried = tail.select("DISTANCE", *keys, (F.lit(first) - F.col("ago")).alias("_order"))
        rows = rows.unionByName(carried, allowMissingColumns=True)
    rolled = trailing_sum(rows, "_order", "DISTANCE", size, keys).where(F.col("request_id").isNotNull())
    drift = rolled.select(
        "request_id",
        F.col("window_rows").alias("window_size"),
        *D.drift_columns(F.col("window_sum"), F.col("window_rows"), size),
    )
    latest = Window.partitionBy(*keys).orderBy(F.col("_order").desc())
    new_tail = rows.withColumn("ago", F.row_number().over(latest)).where(F.col("ago") < size)
    return valid.join(drift, "request_id"), new_tail.select("DISTANCE", *keys, "ago")


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


class BatchFolders:
    """Tables that micro-batches write to ``path``, one folder each, while only the newest are needed."""

    def __init__(self, path: str):
        self.path = path
        self.made: set[int] = set()

    def ids(self, spark: SparkSession) -> list[int]:
        """Batches that have a folder, ascending."""
        return sorted(int(name.split("=")[1]) for name in file_names(spark, self.path) if name.startswith("batch_id="))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))
        self.made.add(batch_id)

    def read(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        """The rows of some batches, with their ``batch_id``."""
        return spark.read.option("basePath", self.path).parquet(*[batch_folder(self.path, i) for i in batch_ids])

    def remove_before(self, spark: SparkSession, batch_id: int) -> None:
        """Remove the folders of batches before ``batch_id``, as far as this object wrote them."""
        for old in sorted(i for i in self.made if i < batch_id):
            remove_folder(spark, batch_folder(self.path, old))
            self.made.remove(old)


class DriftTails:
    """The last distances of every key of a stream, carried from one micro-batch to the next."""

    def __init__(self, path: str, keys: list[str] | None = None, size: int = DRIFT_WINDOW):
        self.keys, self.size = list(keys or []), size
        self.changed, self.full = BatchFolders(f"{path}/changed"), BatchFolders(f"{path}/full")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The newest tail of every key before a micro-batch; None when there is none."""
        full = [i for i in self.full.ids(spark) if i < batch_id][-1:]
        since = [i for i in self.changed.ids(spark) if i < batch_id and i > (full or [-1])[0]]
        parts = [folders.read(spark, ids) for folders, ids in ((self.full, full), (self.changed, since)) if ids]
        if not parts:
            return None
        newest = F.rank().over(Window.partitionBy(*self.keys).orderBy(F.desc("batch_id")))
        return reduce(DataFrame.unionByName, parts).withColumn("_age", newest).where("_age = 1").drop("_age", "batch_id")

    def continue_drift(self, valid: DataFrame, batch_id: int) -> DataFrame:
        """Drift of micro-batch ``batch_id`` after the tails of those before; stores the tails of its own keys."""
        spark = valid.sparkSession
        earlier = self.before(spark, batch_id)
        if earlier is not None and self.keys:
            active = valid.select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct()
            earlier = earlier.join(active, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys], "left_semi")
        drifted, tail = drift_batch(valid, earlier, self.keys, self.size)
        self.changed.write(tail, batch_id)
        if batch_id and batch_id % SNAPSHOT_BATCHES == 0:
            self.full.write(self.before(spark, batch_id + 1), batch_id)
        return drifted

    def remove_unneeded(self, spark: SparkSession, batch_id: int) -> None:
        """Remove tails that neither a replay of ``batch_id`` nor a later micro-batch reads."""
        if full := [i for i in self.full.ids(spark) if i < batch_id]:
            self.changed.remove_before(spark, full[-1] + 1)
            self.full.remove_before(spark, full[-1])


def start_drift_batches(
    valid: DataFrame, out: str, checkpoint: str, keys: list[str] | None = None, size: int = DRIFT_WINDOW
) -> StreamingQuery:
    """Write the drift of every request of a de-duplicated stream of valid requests to ``out``."""
    tails = DriftTails(f"{checkpoint}/drift_tail", keys, size)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            tails.continue_drift(batch, batch_id).write.mode("overwrite").parquet(batch_folder(out, batch_id))
            tails.remove_unneeded(batch.sparkSession, batch_id)
        finally:
            batch.unpersist()

    return valid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).start()
