"""The corpus operators with production settings over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.llm import (
    embedding_dedup,
    html_text,
    imatch,
    lexical_search,
    licenses,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality_crf,
    sharding,
    simhash,
    whitening,
)
from latewing.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SOURCE_EXPONENT = 0.5
ACCEPTED_SCORE = 0.3
SEQUENCE_TOKENS = 2048
VECTOR_COSINE = 0.95
SHARD_BYTES = 64 << 20


def _held_out(doc_id):
    """One document in five never serves for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def token_ranks() -> str:
    """Path of the byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_model(spark: SparkSession, tables_dir: str) -> quality_crf.Chain:
    """Quality model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    return quality_crf.train(read_table(spark, tables_dir, "documents"), labels)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that sources weigh as the square root of their size, in shuffled order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), exponent=SOURCE_EXPONENT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    model = quality_model(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), quality_crf.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), token_ranks(), SEQUENCE_TOKENS)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), VECTOR_COSINE)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, with how it holds up when half of the text is exchanged.

    The last half of each text is replaced by the beginning of the next
    document's. ``near_edited`` is the likeness of the fingerprints before and
    after, ``near_next`` that of the two documents.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Ids may be null or repeated, so rows have a key of their own.
    pairs = neighbours.with_next(docs.withColumn("row", F.monotonically_increasing_id()), "doc_id", "text", "row")
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    texts = pairs.select("row", "next_row", "doc_id", length.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    texts = texts.withColumn("sha256", F.unhex(F.sha2("edited", 256)))
    found = imatch.fingerprints(texts, docs, {"text": "fingerprint", "edited": "edited_fingerprint"})
    # Fingerprints take half the space as bytes while rows are stored and joined.
    prints = ["fingerprint", "edited_fingerprint"]
    found = imatch.cut(found.withColumns({c: F.unhex(c) for c in prints}))
    following = found.select(F.col("row").alias("_next"), F.col("fingerprint").alias("next_fingerprint"))
    joined = found.join(following, F.col("next_row") == F.col("_next"), "left")
    return joined.withColumns({c: F.lower(F.hex(c)) for c in [*prints, "next_fingerprint"]}).select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("sha256")).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        imatch.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        imatch.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document."""
    found = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARD_BYTES)
    return found.select(F.col("id").alias("doc_id"), F.col("bytes").alias("n_bytes"), "shard", "depth", "shard_bytes")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, from exact phrases and from notices that may be misspelt."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    exact, fuzzy = F.col("phrases"), F.col("notices")
    names = lambda column: F.array_join(F.sort_array(F.array_distinct(column)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"),
        F.array_max(exact["first_word"]).alias("last_word"),
        names(exact["label"]).alias("base_labels"),
        names(F.concat(exact["label"], fuzzy["label"])).alias("labels"),
        F.coalesce(F.array_max(F.concat(exact["score"], fuzzy["score"])), F.lit(0.0)).alias("score"),
        F.col("notices"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    found = lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the kinds that a pattern and a checksum settle, and where all spans are."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    settled = [kind.name for kind in (personal_data.EMAIL, personal_data.IP, personal_data.CARD, personal_data.PHONE)]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, settled),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(settled))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding along the four leading components."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))
