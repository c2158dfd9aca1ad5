"""Turn raw documents into packed training sequences.

The stages run in order; each takes the documents that the one before it kept
and its result is written and read again, so a stage that is repeated never
repeats earlier ones. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm import corpus, mixing, packing, quality_crf, simhash
from latewing.session import work_dir
from latewing.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return docs.where(quality_crf.quality_score(corpus.quality_model(spark, sf_dir), F.col("text")) >= corpus.ACCEPTED_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs, corpus.SHINGLE_WORDS, corpus.MAX_BITS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.mix_sources(docs, exponent=corpus.SOURCE_EXPONENT).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs, corpus.token_ranks(), corpus.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
