"""Scoring with a stored logistic model.

``margin = intercept + sum_j w_j (x_j - center_j) / scale_j + sum_c w_c[code_c]``
over the six numeric features and the three code columns; a value without a
term contributes 0. ``probability = 1 / (1 + exp(-margin))`` and the label is
1 exactly when the margin is positive.

The numeric part is a fixed column expression built from at most six terms.
Each code column is matched by a left join with that column's category terms;
the terms are broadcast when their count is below a bound, so the large side
is never shuffled and hot codes cause no skew. Above the bound the join falls
back to a shuffle join, where adaptive execution splits skewed codes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.operators.metrics import confusion_aggs
from latewing.schema import CATEGORICAL, FEATURES, NUMERIC, TARGET
from latewing.sources.model_store import ModelChoice, ModelNotFoundError, choose_served_model

# Category terms per column above which the lookup is not broadcast.
BROADCAST_TERMS_LIMIT = 2_000_000


@dataclass
class TermModel:
    """The parts of one stored model needed to score rows."""

    choice: ModelChoice
    intercept: float
    numeric: list[tuple[str, float, float, float]]
    categories: dict[str, DataFrame]
    category_counts: dict[str, int]

    @property
    def model_path(self) -> str:
        return self.choice.model_path


def load_term_model(terms: DataFrame, model_id: int | None = None, searched: list[str] | None = None) -> TermModel:
    """Read the served model (or ``model_id``) from a term table."""
    if model_id is None:
        choice = choose_served_model(terms, searched)
    else:
        catalog = terms.where(F.col("model_id") == F.lit(model_id)).groupBy("model_id", "model_path").agg(
            F.bool_or("published").alias("published"), F.count(F.lit(1)).alias("terms")
        ).first()
        choice = ModelChoice(catalog["model_id"], catalog["model_path"], bool(catalog["published"]), catalog["terms"])
    mine = terms.where(F.col("model_id") == F.lit(choice.model_id))
    small = (
        mine.where((F.col("term") == "intercept") | ((F.col("term") == "numeric") & F.col("column_name").isin(NUMERIC)))
        .select("term", "column_name", "center", "scale", "weight")
        .collect()
    )
    intercept = sum(r["weight"] for r in small if r["term"] == "intercept")
    numeric = [(r["column_name"], r["center"], r["scale"], r["weight"]) for r in small if r["term"] == "numeric"]
    counts = {
        r["column_name"]: r["n"]
        for r in mine.where(F.col("term") == "category").groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    categories = {}
    for col in CATEGORICAL:
        categories[col] = (
            mine.where((F.col("term") == "category") & (F.col("column_name") == col))
            .groupBy("category")
            .agg(F.sum("weight").alias(f"_w_{col}"))
            .withColumnRenamed("category", f"_k_{col}")
        )
    return TermModel(choice, float(intercept), numeric, categories, {c: counts.get(c, 0) for c in CATEGORICAL})


def numeric_margin(model: TermModel) -> Column:
    expr = F.lit(model.intercept)
    for name, center, scale, weight in model.numeric:
        expr = expr + F.lit(weight) * ((F.col(name).cast("double") - F.lit(center)) / F.lit(scale))
    return expr


def with_category_weights(df: DataFrame, model: TermModel) -> DataFrame:
    """Add ``_w_<column>``, the summed weight of each code column's value; 0 for values without a term."""
    out = df
    for col in CATEGORICAL:
        lookup = model.categories[col]
        if model.category_counts[col] <= BROADCAST_TERMS_LIMIT:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, out[col] == lookup[f"_k_{col}"], "left").drop(f"_k_{col}")
    return out.withColumns({f"_w_{col}": F.coalesce(F.col(f"_w_{col}"), F.lit(0.0)) for col in CATEGORICAL})


def with_margin(df: DataFrame, model: TermModel) -> DataFrame:
    """Add ``_margin`` to rows carrying the nine feature columns."""
    margin = numeric_margin(model)
    for col in CATEGORICAL:
        margin = margin + F.col(f"_w_{col}")
    return with_category_weights(df, model).withColumn("_margin", margin).drop(*[f"_w_{c}" for c in CATEGORICAL])


def explained(df: DataFrame, model: TermModel, key: str) -> DataFrame:
    """What each feature adds to a row's margin: ``key, feature, contribution, position``, strongest first.

    Equal strengths keep the order of the features. With the intercept, the
    contributions of a row add up to its margin.
    """
    parts = {column: F.lit(0.0) for column in FEATURES} | {column: F.col(f"_w_{column}") for column in CATEGORICAL}
    for name, center, scale, weight in model.numeric:
        parts[name] = parts[name] + F.lit(weight) * ((F.col(name).cast("double") - F.lit(center)) / F.lit(scale))
    listed = [
        F.struct((-F.abs(part)).alias("rank"), F.lit(i).alias("at"), F.lit(name).alias("feature"), part.alias("contribution"))
        for i, (name, part) in enumerate(parts.items())
    ]
    ranked = with_category_weights(df, model).select(key, F.posexplode(F.sort_array(F.array(*listed))).alias("place", "part"))
    return ranked.select(key, "part.feature", "part.contribution", (F.col("place") + 1).alias("position"))


def probability_of(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(df: DataFrame, model: TermModel) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 when the margin is positive)."""
    scored = with_margin(df, model)
    return (
        scored.withColumn("probability", probability_of(F.col("_margin")))
        .withColumn("prediction", (F.col("_margin") > 0).cast("int"))
        .drop("_margin")
    )


class DamagedModelError(ValueError):
    """A stored model lacks terms that scoring needs."""


def compare_models(labelled: DataFrame, terms: DataFrame, model_paths: list[str]) -> DataFrame:
    """How the models stored under ``model_paths`` do on the same rows, which are read once.

    Each code is looked up once and gives its weights in all models, so the
    scan and the joins are those of a single model. Returns ``model_path,
    published, rows`` and the confusion counts. A path without a model is an
    error, as is a model without an intercept or with a term that has no
    number; both name the path.
    """
    paths = list(dict.fromkeys(model_paths))
    mine = terms.where(F.col("model_path").isin(paths))
    usable = F.col("weight").isNotNull() & ((F.col("term") != "numeric") | (F.col("center").isNotNull() & (F.col("scale") != 0)))
    about = mine.groupBy("model_path").agg(
        F.bool_or("published").alias("published"),
        (F.count_if(F.col("term") == "intercept") > 0).alias("whole"),
        (F.count_if(~F.coalesce(usable, F.lit(False))) > 0).alias("broken"),
    )
    found = {r["model_path"]: r for r in about.collect()}  # one row per model
    if missing := [path for path in paths if path not in found]:
        raise ModelNotFoundError("no saved model: " + ", ".join(missing))
    if damaged := [path for path in paths if not found[path]["whole"] or found[path]["broken"]]:
        raise DamagedModelError("damaged model: " + ", ".join(damaged))
    small = mine.where((F.col("term") == "intercept") | ((F.col("term") == "numeric") & F.col("column_name").isin(NUMERIC))).collect()
    margins = []
    for path in paths:
        own = [r for r in small if r["model_path"] == path]
        margin = F.lit(float(sum(r["weight"] for r in own if r["term"] == "intercept")))
        for r in own:
            if r["term"] == "numeric":
                margin = margin + F.lit(r["weight"]) * ((F.col(r["column_name"]).cast("double") - F.lit(r["center"])) / F.lit(r["scale"]))
        margins.append(margin)
    rows = labelled.select(TARGET, *CATEGORICAL, F.array(*margins).alias("_margins"))
    for column in CATEGORICAL:
        codes = mine.where((F.col("term") == "category") & (F.col("column_name") == column)).groupBy(F.col("category").alias("_code"))
        weights = [F.coalesce(F.sum(F.when(F.col("model_path") == path, F.col("weight"))), F.lit(0.0)) for path in paths]
        lookup = codes.agg(F.array(*weights).alias("_weights"))
        if lookup.count() <= BROADCAST_TERMS_LIMIT // len(paths):
            lookup = F.broadcast(lookup)
        added = F.when(F.col("_weights").isNull(), F.col("_margins")).otherwise(F.zip_with("_margins", "_weights", lambda margin, weight: margin + weight))
        rows = rows.join(lookup, F.col(column) == F.col("_code"), "left").withColumn("_margins", added).drop("_code", "_weights")
    predicted = rows.select(TARGET, F.posexplode("_margins").alias("_model", "_margin")).withColumn("prediction", (F.col("_margin") > 0).cast("int"))
    counts = {r["_model"]: r for r in predicted.groupBy("_model").agg(F.count("*").alias("rows"), *confusion_aggs()).collect()}
    nothing = {"rows": 0, "tp": 0, "fp": 0, "fn": 0, "tn": 0}
    out = [(path, found[path]["published"], *(counts.get(i, nothing)[name] for name in nothing)) for i, path in enumerate(paths)]
    schema = "model_path string, published boolean, rows long, tp long, fp long, fn long, tn long"
    return labelled.sparkSession.createDataFrame(out, schema)
