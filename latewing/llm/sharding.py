"""Cutting a corpus into shards of a limited size by extendible hashing.

Rows are placed by the leading bits of a hash of their key. Every shard
starts with no bits; only one that is over the byte limit is split on
another bit, so a shard's prefix is as long as its part of the corpus needs.
The directory of prefixes is found from the sizes of fine hash ranges, never
from the rows themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.lineage import cut
from latewing.llm.names import free_names

HASH_BITS = 64
# The ranges that are measured are finer than even shards would be by so many bits.
EXTRA_BITS = 5


def _directory(sizes: DataFrame, bits: int, limit: int) -> DataFrame:
    """``base, range, length, shard_bytes``: the shortest prefix of each fine range that fits the limit.

    ``sizes`` has ``base`` (the bits before these), ``range`` (``bits`` further
    bits), ``bytes`` and ``rows``. Ranges that are too large themselves are
    left out, unless they hold a single row.
    """
    length = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("length")
    prefixes = (
        sizes.select("*", length)
        .withColumn("prefix", F.expr(f"shiftrightunsigned(range, {bits} - length)"))
        .groupBy("base", "length", "prefix")
        .agg(F.sum("bytes").alias("bytes"), (F.sum("bytes") <= limit).alias("small"), F.sum("rows").alias("rows"))
        .withColumn("fits", F.col("small") | (F.col("rows") == 1))
    )
    split = prefixes.where("NOT fits").select("base", (F.col("length") + 1).alias("length"), F.col("prefix").alias("parent"))
    halves = prefixes.where("fits").withColumn("parent", F.shiftrightunsigned("prefix", 1))
    shards = halves.join(split, ["base", "length", "parent"], "left_semi").unionByName(halves.where("length = 0"))
    entries = F.expr(f"sequence(shiftleft(prefix, {bits} - length), shiftleft(prefix + 1, {bits} - length) - 1)")
    return shards.select("base", F.explode(entries).alias("range"), "length", F.col("bytes").alias("shard_bytes"))


def assign_shards(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, bytes, shard, depth, shard_bytes`` of every row of ``docs``.

    ``bytes`` is the UTF-8 size of the text (0 for null). ``shard`` is the
    prefix as a string of 0 and 1 (empty for an undivided corpus) and
    ``shard_bytes`` the size of all its rows, at most ``limit``. Two cases
    can't be split by hashing the key: a single text over the limit gets a
    shard of its own, and rows that share one key (null included) continue on
    the bits of a hash of their text and then of a row number.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(
        F.col(id_col).alias("id"),
        size.alias("bytes"),
        F.xxhash64(id_col).alias("hash"),
        F.xxhash64(F.lit(1), text_col).alias("text_hash"),
    )
    rows = cut(rows.withColumn("row_hash", F.xxhash64(F.monotonically_increasing_id())))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    bits = min(30, max(1, math.ceil(math.log2(max(1, total / limit))) + EXTRA_BITS))
    hashes = ["hash", "text_hash", "row_hash"]
    placed, left, depth = None, rows.withColumn("base", F.lit("")), 0
    while True:
        level, start = divmod(depth, HASH_BITS)
        take = min(bits, HASH_BITS - start)
        here = F.shiftrightunsigned(F.shiftleft(hashes[level], start), HASH_BITS - take)
        left = left.withColumn("range", here)
        sizes = left.groupBy("base", "range").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        found = left.join(_directory(sizes, take, limit), ["base", "range"], "left")
        found = cut(found.withColumn("path", F.concat("base", F.lpad(F.bin("range"), take, "0"))))
        done = found.where("length IS NOT NULL").withColumn("depth", F.col("length") + depth)
        done = done.select("id", "bytes", F.expr("left(path, depth)").alias("shard"), "depth", "shard_bytes")
        placed = done if placed is None else placed.union(done)
        left = found.where("length IS NULL").select("id", "bytes", *hashes, F.col("path").alias("base"))
        depth, bits = depth + take, 8
        if depth == HASH_BITS * len(hashes) or left.isEmpty():
            return placed


def write_shards(docs: DataFrame, path: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet under ``path``, one folder ``shard=<prefix>`` for each shard.

    Ids must be unique; the path must not exist.
    """
    (own,) = free_names(docs, "_id")
    shards = assign_shards(docs, limit, id_col, text_col)
    shards = shards.select(F.col("id").alias(own), F.concat(F.lit("p"), "shard").alias("shard"))
    joined = docs.drop("shard").join(shards, F.col(id_col).eqNullSafe(F.col(own))).drop(own)
    joined.repartition("shard").write.partitionBy("shard").parquet(path)
