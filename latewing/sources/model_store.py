"""Stored logistic models, one row per term.

A model table holds ``model_id, model_path, published, term, column_name,
category, center, scale, weight``: one ``intercept`` row, one ``numeric`` row
per standardised feature and one ``category`` row per one-hot category. The
served model is the published one when present, else the latest (highest id)
unpublished one.

A store is a folder of such terms with numbered manifests, the newest of which
says where each model's terms lie and which model is published.

Fitted ``PipelineModel``s are saved with Spark ML's writer and exported to the
same term layout, so one table can serve models trained anywhere.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewing.sources import small_files

TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("term", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


class ModelNotFoundError(FileNotFoundError):
    """No candidate model exists."""


@dataclass(frozen=True)
class ModelChoice:
    model_id: int
    model_path: str
    published: bool
    terms: int


def model_catalog(terms: DataFrame) -> list[dict]:
    """One entry per stored model: id, path, published flag and number of terms.

    The catalog has one row per model, so collecting it is bounded by the
    number of models, not by the data.
    """
    return [r.asDict() for r in models(terms).collect()]


def choose_served_model(terms: DataFrame, searched: list[str] | None = None) -> ModelChoice:
    """The published model if any, else the latest unpublished one.

    Fails naming every place searched when there is no model at all.
    """
    catalog = model_catalog(terms)
    published = sorted((m for m in catalog if m["published"]), key=lambda m: m["model_id"])
    latest = sorted((m for m in catalog if not m["published"]), key=lambda m: m["model_id"])
    for group in (published, latest):
        if group:
            m = group[-1]
            return ModelChoice(m["model_id"], m["model_path"], bool(m["published"]), m["terms"])
    places = searched or ["published model", "latest model"]
    raise ModelNotFoundError("no model found; searched: " + ", ".join(places))


def served_model_summary(terms: DataFrame, searched: list[str] | None = None) -> DataFrame:
    """One row describing the served model: id, path and number of terms."""
    choice = choose_served_model(terms, searched)
    return (
        terms.where(F.col("model_id") == F.lit(choice.model_id))
        .groupBy("model_id", "model_path")
        .agg(F.count(F.lit(1)).alias("terms"))
    )


def save_pipeline(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing what is there."""
    model.write().overwrite().save(path)
    return path


def load_first_pipeline(candidates: list[str]) -> tuple[PipelineModel, str]:
    """Load the first candidate that exists; fail naming all of them otherwise.

    A folder that exists but holds no readable model is an error, so a damaged
    model never gives way to another one unnoticed.
    """
    spark = SparkSession.active()
    for path in candidates:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return PipelineModel.load(path), path
    raise ModelNotFoundError("no model found; searched: " + ", ".join(candidates))


@dataclass(frozen=True)
class Manifest:
    """The models of a store: ``folders`` of terms by model id, and the ids of published ones."""

    version: int
    folders: dict[int, str]
    published: list[int]


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """The store's newest manifest; an empty one when nothing has been stored."""
    names = small_files.file_names(spark, f"{path}/manifests")
    if not names:
        return Manifest(0, {}, [])
    found = json.loads(small_files.read_text(spark, f"{path}/manifests/{names[-1]}"))
    return Manifest(int(names[-1].split(".")[0]), {int(k): v for k, v in found["folders"].items()}, found["published"])


def _commit(spark: SparkSession, path: str, change: Callable[[Manifest], Manifest]) -> Manifest:
    """Write the next manifest: ``change`` of the newest, made again if another writer was faster."""
    while True:
        new = change(read_manifest(spark, path))
        text = json.dumps({"folders": new.folders, "published": new.published})
        if small_files.create_text(spark, f"{path}/manifests/{new.version + 1:012}.json", text):
            return new


def write_terms(terms: DataFrame, path: str) -> None:
    """Store models' terms, in place of earlier terms of the same models; other models stay.

    Terms go to a new folder, and no stored file is ever changed. They count
    from the moment that a manifest lists them, so a stop at any point leaves
    the store as it was, and jobs that read the earlier terms go on. A model is
    published if any of its terms says so.
    """
    spark = terms.sparkSession
    columns = [f.name for f in TERMS_SCHEMA.fields if f.name != "published"]
    folder = uuid.uuid4().hex
    terms.select(*columns, F.col("model_id").alias("model")).write.partitionBy("model").parquet(f"{path}/terms/{folder}")
    flags = {r["model_id"]: r["published"] for r in terms.groupBy("model_id").agg(F.bool_or("published").alias("published")).collect()}

    def change(now: Manifest) -> Manifest:
        published = {i for i in now.published if i not in flags} | {i for i, flag in flags.items() if flag}
        return Manifest(now.version, now.folders | {i: f"{folder}/model={i}" for i in flags}, sorted(published))

    _commit(spark, path, change)


def models(terms: DataFrame) -> DataFrame:
    """One row per stored model: id, path, whether it is published and its number of terms."""
    return terms.groupBy("model_id").agg(
        F.min("model_path").alias("model_path"), F.bool_or("published").alias("published"), F.count(F.lit(1)).alias("terms")
    )


def publish_latest(spark: SparkSession, path: str) -> int:
    """Make the model with the highest id the only published one in the store; returns its id.

    Only a manifest is written, so terms are never touched, and until it is
    there the earlier model is served. Fails when the store holds no model.
    """

    def change(now: Manifest) -> Manifest:
        if not now.folders:
            raise ModelNotFoundError(f"no trained model in {path}")
        return Manifest(now.version, now.folders, [max(now.folders)])

    return _commit(spark, path, change).published[0]


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """The terms of all stored models, as the newest manifest lists them."""
    now = read_manifest(spark, path)
    if not now.folders:
        return spark.createDataFrame([], TERMS_SCHEMA)
    terms = spark.read.schema(TERMS_SCHEMA).parquet(*[f"{path}/terms/{folder}" for folder in now.folders.values()])
    published = F.col("model_id").isin(now.published) if now.published else F.lit(False)
    return terms.withColumn("published", published)
