"""Exact ranked search of documents by the terms that they share with query texts.

A document's vector holds, for each term, how much its occurrences there
count given the document's length; a query's vector holds the weights of its
terms, which are high for rare ones. The score is the inner product of both, in
whole numbers. Every task keeps its documents in ball trees: no document in a
ball can score more than the ball's centre plus its radius times the length of
the query vector. Balls are opened from the highest such bound down, until no
bound reaches the lowest of the best scores found.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewing.llm.lineage import cut

# Terms are runs of ASCII letters and digits and of any character beyond ASCII; only A-Z are folded.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Queries that are answered in one pass over the documents, and the terms that they may have together.
BLOCK_QUERIES = 2000
BLOCK_TERMS = 50_000
# Numbers in the table of one tree's documents and terms.
TREE_CELLS = 16_000_000
TREE_ROWS = 16_384
LEAF_ROWS = 64
# One document in so many is searched first, for scores that the best ones must reach.
SCOUTS = 16


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(FOLD).split()


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, and the numbers of each one's terms in ``vocabulary``."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def query_blocks(rows: Iterable[Row]) -> Iterator[Queries]:
    """Queries in blocks of bounded size; those without a term are left out."""
    ids, terms, vocabulary = [], [], {}
    for query_id, text in rows:
        own = sorted(set(terms_of(text)))
        if not own:
            continue
        if ids and (len(ids) >= BLOCK_QUERIES or len(vocabulary) + len(own) > BLOCK_TERMS):
            yield Queries(ids, terms, vocabulary)
            ids, terms, vocabulary = [], [], {}
        ids.append(query_id)
        terms.append(np.array([vocabulary.setdefault(t, len(vocabulary)) for t in own]))
    if ids:
        yield Queries(ids, terms, vocabulary)


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``docs`` (``id, text``) as ``id, n_terms, terms, counts``: all terms counted, those of ``vocabulary`` listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py() or b"")
                known = {vocabulary[t]: c for t, c in Counter(found).items() if t in vocabulary}
                sizes.append(len(found))
                terms.append(list(known))
                counts.append(list(known.values()))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_terms", "terms", "counts"])

    fields = T.StructType.fromDDL("n_terms long, terms array<int>, counts array<long>").fields
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, T.StructType([docs.schema["id"], *fields]))


class BallTree:
    """Balls around halves of halves of the rows of a sparse table, level by level.

    ``row``, ``column`` and ``value`` list the entries. The balls of a level
    hold equally many rows, give or take one; ball ``i`` is cut into ``2i`` and
    ``2i + 1`` of the next level, between two rows that lie far apart.
    """

    def __init__(self, rows: int, columns: int, row: np.ndarray, column: np.ndarray, value: np.ndarray):
        squares = np.bincount(row, value * value, rows)
        self.ball, self.centres, self.radii = np.zeros(rows, np.int64), [], []
        depth = max(0, math.ceil(math.log2(rows / LEAF_ROWS)))

        def table(entries: np.ndarray, balls: np.ndarray, count: int) -> np.ndarray:
            return np.bincount(balls * columns + column[entries], value[entries], count * columns).reshape(count, columns)

        def distances(points: np.ndarray) -> np.ndarray:
            """Squared distance of each row from the point of its ball."""
            inner = np.bincount(row, value * points[self.ball[row], column], rows)
            return np.maximum(squares - 2 * inner + (points**2).sum(1)[self.ball], 0)

        def farthest(points: np.ndarray, count: int) -> np.ndarray:
            """The row of each ball that lies farthest from the ball's point, as a table."""
            order = np.lexsort((distances(points), self.ball))
            last = order[np.searchsorted(self.ball[order], np.arange(count), "right") - 1]
            picked = np.flatnonzero(np.isin(np.arange(rows), last)[row])
            return table(picked, self.ball[row[picked]], count)

        for level in range(depth + 1):
            count = 1 << level
            sizes = np.bincount(self.ball, minlength=count)
            centres = table(slice(None), self.ball[row], count) / np.maximum(sizes, 1)[:, None]
            radii = np.zeros(count)
            np.maximum.at(radii, self.ball, distances(centres))
            self.centres.append(centres)
            # The addend covers what the subtraction of large squares loses.
            self.radii.append(np.sqrt(radii) + 1e-6 * np.sqrt(squares.max()))
            if level < depth:
                one = farthest(centres, count)
                across = farthest(one, count) - one
                along = np.bincount(row, value * across[self.ball[row], column], rows)
                order = np.lexsort((along, self.ball))
                place = np.empty(rows, np.int64)
                place[order] = np.arange(rows) - (np.cumsum(sizes) - sizes)[self.ball[order]]
                self.ball = 2 * self.ball + (2 * place >= sizes[self.ball])


def best_first(bounds: list[np.ndarray], least: Callable[[], float]) -> Iterator[int]:
    """Leaves in the order of their bounds, as long as a bound reaches ``least()``; ``bounds`` has those of each level."""
    open_balls = [(-bounds[0][0], 0, 0)]
    while open_balls and -open_balls[0][0] >= least():
        _, level, ball = heapq.heappop(open_balls)
        if level == len(bounds) - 1:
            yield ball
        else:
            for child in (2 * ball, 2 * ball + 1):
                heapq.heappush(open_balls, (-bounds[level + 1][child], level + 1, child))


def _best_documents(counted: DataFrame, queries: Queries, weights: np.ndarray, docs: int, total: int, k: int, floors: list[int]) -> DataFrame:
    """The ``k`` best documents of each task for each query, as ``query, id, score``; scores below a query's floor are left out."""
    roots = np.sqrt(weights)
    width = len(weights)
    rows_per_tree = max(LEAF_ROWS, min(TREE_ROWS, TREE_CELLS // width))

    def search(batches: list[pa.RecordBatch], first: int, best: list[list]) -> None:
        """Bring ``best`` up to date with documents whose places in the order of ids start at ``first``."""
        found = pa.Table.from_batches(batches).combine_chunks()
        ids, lengths = found["id"].to_pylist(), pc.list_value_length(found["terms"]).to_numpy()
        row = np.repeat(np.arange(len(ids)), lengths)
        if not len(row):
            return
        column, count = (pc.list_flatten(found[name]).to_numpy().astype(np.int64) for name in ("terms", "counts"))
        # Python's own numbers, as the products can exceed 64 bits.
        norm = np.array([50 + 50 * n * docs // total for n in found["n_terms"].to_pylist()])
        value = 1_000_000_000 * count // (1000 * count + 20 * norm[row])
        tree = BallTree(len(ids), width, row, column, value * roots[column])
        order = np.argsort(tree.ball, kind="stable")
        starts = np.searchsorted(tree.ball[order], np.arange(len(tree.radii[-1]) + 1))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        table = np.zeros((len(ids), width), np.int32)
        table[place[row], column] = value
        for query, own in enumerate(queries.terms):
            found, length = best[query], math.sqrt(weights[own].sum())
            bounds = [(c[:, own] @ roots[own] + r * length) * (1 + 1e-9) for c, r in zip(tree.centres, tree.radii)]
            least = lambda: max(floors[query], found[0][0] if len(found) == k else 1)
            for leaf in best_first(bounds, least):
                at = slice(starts[leaf], starts[leaf + 1])
                scores = table[at, own].astype(np.int64) @ weights[own]
                for i in np.flatnonzero(scores >= least()):
                    doc = int(order[at.start + i])
                    entry = (int(scores[i]), -(first + doc), ids[doc])
                    heapq.heappush(found, entry) if len(found) < k else heapq.heappushpop(found, entry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, seen, waiting, rows = [[] for _ in queries.ids], 0, [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_tree):
                part = batch.slice(start, rows_per_tree)
                if rows + part.num_rows > rows_per_tree:
                    search(waiting, seen, best)
                    seen, waiting, rows = seen + rows, [], 0
                waiting.append(part)
                rows += part.num_rows
        if waiting:
            search(waiting, seen, best)
            found = [(query, doc, score) for query, rows in enumerate(best) for score, _, doc in rows]
            columns = [list(c) for c in zip(*found)] or [[], [], []]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), waiting[0].schema.field(0).type, pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["query", "id", "score"])

    schema = T.StructType([T.StructField("query", T.IntegerType()), counted.schema["id"], T.StructField("score", T.LongType())])
    # In the order of ids, so that the first of equal scores is the one to keep.
    found = counted.sortWithinPartitions("id").mapInArrow(run, schema)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    counted = cut(term_counts(docs, queries.vocabulary))
    filled, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, found in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * found + 1)))
    search = lambda some, floors: _best_documents(some, queries, weights, filled, total or 1, k, floors)
    floors = [1] * len(queries.ids)
    scouts = search(counted.where(F.pmod(F.xxhash64("id"), F.lit(SCOUTS)) == 0), floors)
    for query, score in scouts.where(F.col("rank") == k).select("query", "score").toLocalIterator():
        floors[query] = score
    ids = counted.sparkSession.createDataFrame(list(enumerate(queries.ids)), T.StructType([T.StructField("query", T.IntegerType()), T.StructField("query_id", T.LongType())]))
    return search(counted, floors).join(F.broadcast(ids), "query").select("query_id", "rank", "id", "score")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each query, as ``query_id, rank, id, score``.

    Only scores above 0 count. Equal scores are ranked by ascending document
    id, null ids first; rows that repeat a document are ranked one after the
    other. Repeated queries are answered once, and different texts under one id
    each get a ranking. Null and empty texts have no terms: such documents are
    never found, and such queries have no rows. Query ids are integers.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("id"), F.col(query_text_col).cast("string").cast("binary").alias("text"))
    blocks = query_blocks(asked.where("text IS NOT NULL").distinct().toLocalIterator())
    found = [_search_block(rows, block, k) for block in blocks]
    if found:
        return reduce(DataFrame.union, found)
    schema = T.StructType.fromDDL("query_id long, rank int")
    return docs.sparkSession.createDataFrame([], T.StructType([*schema.fields, rows.schema["id"], T.StructField("score", T.LongType())]))
