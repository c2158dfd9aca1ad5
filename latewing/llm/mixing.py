"""Mixing the sources of a corpus to target weights by repeating documents.

A source that should weigh more than it does has its documents repeated, one
that should weigh less has some left out. The number of copies of a document
is Poisson distributed with its source's repetition rate as mean, so
documents are drawn independently and no source has to be counted off. The
distribution is inverted at a number hashed from the document and a seed:
the same seed gives the same mixture, however the rows are distributed. Large
rates are drawn as sums of independent parts, which are Poisson distributed too.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.lineage import cut
from latewing.llm.names import free_names

# Tables of rates with up to so many sources are broadcast; larger ones are joined by shuffling.
BROADCAST_SOURCES = 10_000
# Largest mean of one draw; larger rates are split into equal parts that are drawn one by one.
LARGEST_MEAN = 16.0


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source, size``: characters of text per source; null is a source of its own."""
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double"))
    return docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Target weight of each source: its size raised to ``exponent``; below 1 this lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``source, rate``: mean copies per document that give the sources their weights at unchanged total size.

    Weights need not sum to one. A source without a weight, or with one that
    is null, NaN or not positive, gets rate 0; one without text gets rate 1.
    """
    usable = F.when((F.col("weight") > 0) & ~F.isnan("weight"), F.col("weight")).otherwise(0.0)
    wanted = weights.groupBy(F.col("source").alias("_source")).agg(F.sum(usable).alias("weight"))
    joined = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").fillna({"weight": 0.0})
    # Weights of sources without text can't be met, so the others share them.
    totals = joined.agg(
        F.sum("size").alias("total"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("weights")
    ).first()
    scale = (totals["total"] or 0.0) / (totals["weights"] or 1.0)
    return joined.select("source", F.when(F.col("size") > 0, F.col("weight") * scale / F.col("size")).otherwise(1.0).alias("rate"))


def poisson_draw(mean, uniform):
    """Copies at ``uniform`` (0 to 1) of the distribution with a mean up to LARGEST_MEAN, as a column.

    Counts the values whose cumulative probability lies at or below
    ``uniform``. The sum stops where the terms left over are smaller than the
    steps of ``uniform``.
    """
    last = int(LARGEST_MEAN + 12 * math.sqrt(LARGEST_MEAN)) + 8
    # State: term k of the distribution, its cumulative sum, copies so far.
    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("sum"), F.lit(0).alias("copies"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(last)),
        start,
        lambda s, k: F.struct(
            (s["term"] * mean / k).alias("term"),
            (s["sum"] + s["term"] * mean / k).alias("sum"),
            (s["copies"] + (s["sum"] <= uniform).cast("int")).alias("copies"),
        ),
        lambda s: s["copies"],
    )


def hashed_uniform(*cols, seed: int):
    """A number from 0 (included) to 1 (excluded) that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def poisson_copies(rate, *cols, seed: int):
    """Copies of a row, Poisson distributed with mean ``rate``, that depend on the columns and the seed alone."""
    parts = F.ceil(rate / LARGEST_MEAN).cast("int")
    drawn = F.aggregate(
        F.sequence(F.lit(1), parts),
        F.lit(0),
        lambda copies, part: copies + poisson_draw(rate / parts, hashed_uniform(*cols, part, seed=seed)),
    )
    return F.when(rate > LARGEST_MEAN, drawn).otherwise(poisson_draw(rate, hashed_uniform(*cols, seed=seed)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    exponent: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with each document repeated so that the sources reach their target weights, in shuffled order.

    ``weights`` has ``source, weight``; without it the sources are weighted by
    their size to the power ``exponent``. Columns are those of ``docs`` and
    ``copy_no`` (from 0; it replaces a column of that name). Null sources are
    one source and null texts have no size. Rows with the same id get the same
    count, and so do rows without an id that have the same text.
    """
    sizes = cut(source_sizes(docs, source_col, text_col))  # one small row a source, used several times
    rates = repetition_rates(sizes, weights if weights is not None else tempered_weights(sizes, exponent))
    source, rate, copies, place = free_names(docs, "_source", "_rate", "_copies", "_place")
    rates = rates.select(F.col("source").alias(source), F.col("rate").alias(rate))
    few = len(rates.take(BROADCAST_SOURCES + 1)) <= BROADCAST_SOURCES
    columns = [c for c in docs.columns if c != "copy_no"]
    rated = docs.join(F.broadcast(rates) if few else rates, F.col(source_col).eqNullSafe(F.col(source)))
    # Hashes pass over nulls, so the text counts only where there is no id.
    row = [F.col(id_col), F.when(F.col(id_col).isNull(), F.xxhash64(text_col))]
    drawn = rated.withColumn(copies, poisson_copies(F.col(rate), *row, seed=seed)).where(F.col(copies) > 0)
    repeated = drawn.withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.col(copies) - 1)))
    shuffled = repeated.withColumn(place, F.xxhash64(F.lit(seed + 1), *row, F.col("copy_no")))
    shuffled = shuffled.repartition(place).sortWithinPartitions(place)
    return shuffled.select(*columns, "copy_no")
