"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint in which each bit is the majority
vote of its word shingles' hashes, so similar texts differ in few bits.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked.

The links are found by meeting in the middle: two fingerprints at distance 2
share a variant that is one flipped bit from each. Every distinct fingerprint
emits all variants within half the radius, the variants are shuffled, and the
fingerprints that collide are compared exactly. An odd radius has no whole
half, so the 64 bits are cut into blocks and one block is left out at a time:
any pair at distance 3 differs in some block, and without that block is at
distance 2 or less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.components import connected_components
from latewing.llm.lineage import cut
from latewing.llm.names import free_names

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
ALL_BITS = (1 << 64) - 1
# Up to so many colliding fingerprints are compared pair by pair.
PAIRWISE_LIMIT = 64
# Hashes counted at once; bounds the memory of a very long text.
COUNT_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as an unsigned number; 0 without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)]).tolist()
    width = min(shingle, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNT_BLOCK):
        spans = zip(starts[at : min(at + COUNT_BLOCK, n)], starts[at + width :])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i : j - 1], HASH_SEED) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` (signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ball(bits: list[int], radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of ``bits``."""
    masks = [[0]]
    for _ in range(radius):
        masks.append([m | 1 << b for m in masks[-1] for b in bits if (1 << b) > m])
    return [m for level in masks for m in level]


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """``key, flip, fingerprint``: two fingerprints within ``max_bits`` share at least one key.

    ``flip`` marks the bits in which the key differs from the fingerprint outside the block left out.
    """
    radius = max_bits // 2
    blocks = [range(0, 21), range(21, 42), range(42, 64)] if max_bits % 2 else [range(0)]
    keeps, flips = [], []
    for block in blocks:
        kept = [b for b in range(64) if b not in block]
        ball = _ball(kept, radius)
        keeps += [_signed(sum(1 << b for b in kept))] * len(ball)
        flips += map(_signed, ball)
    every = prints.select("fingerprint", F.posexplode(F.lit(flips)).alias("at", "flip"))
    return every.select(
        F.col("fingerprint").bitwiseAND(F.get(F.lit(keeps), F.col("at"))).bitwiseXOR(F.col("flip")).alias("key"), "flip", "fingerprint"
    )


def _links_of_pairs(collisions: DataFrame, max_bits: int) -> DataFrame:
    """Exact comparison of the members of small groups.

    Fingerprints that agree outside the block share all their keys; they are compared at the unchanged one.
    """
    member = F.struct("fingerprint", "flip")
    groups = collisions.where(F.col("n") <= PAIRWISE_LIMIT).groupBy("key").agg(F.collect_list(member).alias("all"))

    def is_link(a, b):
        once = (a["flip"] != b["flip"]) | (a["flip"] == 0)
        near = F.bit_count(a["fingerprint"].bitwiseXOR(b["fingerprint"])) <= max_bits
        return (a["fingerprint"] < b["fingerprint"]) & once & near

    links = F.transform(
        "all",
        lambda a: F.transform(
            F.filter("all", lambda b: is_link(a, b)),
            lambda b: F.struct(a["fingerprint"].alias("a"), b["fingerprint"].alias("b")),
        ),
    )
    return groups.select(F.inline(F.flatten(links))).distinct()


def _links_of_dense(collisions: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that crowd together, without comparing pairs.

    Each emits every point up to the larger half of the radius away. All that
    lie within the smaller half of a point are linked to all that emit it, so
    one link per emitted point, to the lowest of the near ones, joins exactly
    the right fingerprints.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = F.lit([_signed(m) for m in _ball(list(range(64)), far)])
    dense = collisions.where(F.col("n") > PAIRWISE_LIMIT).select("fingerprint").distinct()
    points = dense.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("key"), "fingerprint", (F.bit_count("flip") <= near).alias("near")
    )
    lowest = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("key"))
    return points.select(F.col("fingerprint").alias("a"), lowest.alias("b")).where("a <> b").distinct()


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits of each other (at most 3).

    Every link is a true one; in crowded places only as many are returned as keep everything connected.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    size = F.count("*").over(Window.partitionBy("key"))
    collisions = cut(_variants(prints, max_bits).withColumn("n", size).where("n > 1"))
    return _links_of_pairs(collisions, max_bits).union(_links_of_dense(collisions, max_bits))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, fingerprint, component`` of every row of ``docs``.

    ``component`` is the lowest id reachable over links of at most
    ``max_bits`` differing bits. A null or wordless text has fingerprint 0 and
    is linked like any other. Rows with a null id link nothing; they get the
    component of other rows with their fingerprint, or null. Repeated ids
    give repeated rows.
    """
    prints = cut(fingerprints(docs, shingle, id_col, text_col))
    classes = cut(prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first")))
    links = near_links(classes.select("fingerprint"), max_bits)
    # Components are named by ids, so links between fingerprints become links between their first documents.
    ends = (
        links.join(classes.select(F.col("fingerprint").alias("a"), F.col("first").alias("id_a")), "a")
        .join(classes.select(F.col("fingerprint").alias("b"), F.col("first").alias("id_b")), "b")
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )
    found = connected_components(ends)
    components = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component")
    )
    return prints.join(components, "fingerprint", "left").select("id", "fingerprint", "component")


def keep_one_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document that names it.

    Columns are unchanged. Of several rows with that id one stays. Rows
    without an id cannot be told apart and all stay.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    named, nth = free_names(docs, "_kept", "_nth")
    kept = found.where("id = component").select(F.col("id").alias(named)).distinct()
    with_id = docs.join(kept, F.col(id_col).cast("long") == F.col(named))
    order = Window.partitionBy(named).orderBy(F.xxhash64(text_col), F.xxhash64(*docs.columns))
    unique = with_id.withColumn(nth, F.row_number().over(order)).where(F.col(nth) == 1).select(*docs.columns)
    return unique.unionByName(docs.where(F.col(id_col).isNull()))
