"""Near-duplicate vectors by cosine similarity, exact and without comparing every pair in full.

The vectors are rotated onto their principal components, so the leading
dimensions carry most of each vector. Ordered by the first one and cut into
tiles, only tiles within reach of each other are compared. A comparison adds
up products of the leading dimensions first; what the others can still add is
at most the product of the two remaining norms, and a pair is given up as
soon as even that would not reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.functions.ranges import even_bounds
from latewing.llm.components import connected_components
from latewing.llm.lineage import cut

# Numbers in a tile. A vector is sent once for each tile within reach, so larger tiles mean fewer copies;
# a comparison holds two tiles.
TILE_VALUES = 1 << 20
# Rows of the two tiles compared at a time; their bounds fit a processor's cache.
STRIP_ROWS, STRIP_OTHERS = 512, 1024
# Below this share of open pairs, these are followed one by one instead of by whole rows.
SPARSE_SHARE = 0.005
# Vectors with equal leading values are spread over tiles by moving each by up to this much.
SPREAD = 1e-3
ROUNDING = 1e-9
# Leading values are counted in steps of one over this to find the bounds of the tiles.
LEAD_STEPS = 1 << 40


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of a list column in double precision; shorter ones end in zeros."""
    lengths = np.asarray(column.value_lengths())
    flat = np.asarray(column.flatten(), np.float64)
    if len(flat) == len(lengths) * dims:
        return flat.reshape(-1, dims)
    out = np.zeros((len(lengths), dims))
    out[np.arange(dims) < lengths[:, None]] = flat
    return out


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # else squares may overflow or vanish
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthonormal axes (columns) of the unit vectors, the one that carries most first."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if len(batch):
                units = _units(_matrix(batch.column(0), dims))
                total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(moments, "cell long, value double")
    table = np.zeros(dims * dims)
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():  # dims * dims rows
        table[row["cell"]] = row["value"]
    return np.ascontiguousarray(np.linalg.eigh(table.reshape(dims, dims))[1][:, ::-1])


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from each dimension on, and 0 after the last."""
    norms = np.sqrt(np.cumsum((vectors * vectors)[:, ::-1], 1)[:, ::-1])
    return np.concatenate([norms, np.zeros((len(vectors), 1))], 1)


def bound_steps(rotated: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Left and right factors, whose products add up to upper bounds of the cosines, closer with every step.

    A step adds the products of its dimensions and the product of the norms
    that remain after them, and takes back that of the step before, so one
    matrix product does it all. Single precision is enough for bounds.
    """
    rest, dims = suffix_norms(rotated), rotated.shape[1]
    left, right, done, to = [], [], 0, min(dims, max(8, dims // 4))
    while done < dims:
        own = [rotated[:, done:to], rest[:, to : to + 1]]
        before = [rest[:, done : done + 1]] if done else []
        left.append(np.concatenate([*own, *before], 1).astype(np.float32))
        right.append(np.concatenate([*own, *[-x for x in before]], 1).astype(np.float32))
        done, to = to, min(dims, 2 * to)
    return left, right


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that may be similar, from ``bound_steps`` of both sides.

    Leaves out no pair at or above the threshold. Stops as soon as few pairs
    are open, since these are then cheaper to compare one by one.
    """
    # Twice the rounding errors that the sums can gather in single precision.
    least = np.float32(threshold - (sum(x.shape[1] for x in left) + 8) * 2.0**-22)
    bounds = np.zeros((len(left[0]), len(right[0])), np.float32)
    for a, b in zip(left, right):
        bounds += a @ b.T
        found = np.flatnonzero(bounds >= least)
        if len(found) <= SPARSE_SHARE * bounds.size:
            break
    return np.divmod(found, bounds.shape[1])


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the lowest group number among them, in place."""
    while len(a):
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (up := group[group]).tobytes() != group.tobytes():
            group[:] = up
        open_ = group[a] != group[b]
        a, b = a[open_], b[open_]


def _compare_tiles(ids, copies, vectors, is_left, same: bool, axes: np.ndarray, threshold: float):
    """Links per row of two tiles, counted with copies, and each linked row's group within the two."""
    units = _units(vectors)
    steps_left, steps_right = bound_steps(units @ axes)
    left, right = np.flatnonzero(is_left), np.flatnonzero(is_left if same else ~is_left)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(left), STRIP_ROWS):
        strip = left[at : at + STRIP_ROWS]
        strip_steps = [x[strip] for x in steps_left]
        for beside in range(at if same else 0, len(right), STRIP_OTHERS):
            others = right[beside : beside + STRIP_OTHERS]
            i, j = similar_pairs(strip_steps, [x[others] for x in steps_right], threshold)
            i, j = strip[i], others[j]
            keep = i < j if same else slice(None)
            i, j = i[keep], j[keep]
            for part in range(0, len(i), 1 << 16):
                p, q = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
                true = np.einsum("ij,ij->i", units[p], units[q]) >= threshold
                p, q = p[true], q[true]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                _join_groups(group, p, q)
    return links, group


def similar_vectors(distinct: DataFrame, dims: int, threshold: float) -> DataFrame:
    """``id, links, group`` for each linked vector of ``distinct`` (``id, copies, embedding``), possibly in several rows.

    ``links`` adds up to the vectors linked with it, copies included;
    ``group`` is another id that it is connected with.
    """
    axes = principal_axes(distinct, dims)
    first = np.ascontiguousarray(axes[:, 0])

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = _units(_matrix(batch.column("embedding"), dims)) @ first if len(batch) else np.zeros(0)
            spread = np.asarray(batch.column("spread")) * SPREAD
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(value + spread)], ["id", "copies", "embedding", "lead"])

    spread = (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)).alias("spread")
    # Single precision stays as it is on the way, at half the size; comparisons are in double precision.
    kind = "array<float>" if distinct.schema["embedding"].dataType.elementType.typeName() == "float" else "array<double>"
    columns = f"id long, copies long, embedding {kind}, lead double"
    led = cut(distinct.select("id", "copies", F.col("embedding").cast(kind), spread).mapInArrow(lead, columns))
    tiles = max(1, math.ceil(led.count() * dims / TILE_VALUES))
    steps = led.select((F.col("lead") * LEAD_STEPS).cast("long").alias("step"))
    bounds = np.array(even_bounds(steps, "step", tiles), np.float64) / LEAD_STEPS
    # Unit vectors at the threshold are this far apart, so their leading values are no further.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SPREAD + ROUNDING

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every pair of tiles in which it may find a partner."""
        for batch in batches:
            value = np.asarray(batch.column("lead"))
            own = np.searchsorted(bounds, value, "left")
            low, high = np.searchsorted(bounds, value - reach, "left"), np.searchsorted(bounds, value + reach, "left")
            row = np.repeat(np.arange(len(value)), high - low + 1)
            other = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)]) if len(row) else row
            mine = own[row]
            for at in range(0, len(row), 10_000):
                part = slice(at, at + 10_000)
                sent = batch.select(["id", "copies", "embedding"]).take(pa.array(row[part]))
                pair = [pa.array(f(mine[part], other[part]).astype(np.int32)) for f in (np.minimum, np.maximum)]
                is_left = pa.array(mine[part] <= other[part])
                yield pa.RecordBatch.from_arrays([*pair, is_left, *sent.columns], ["tile_a", "tile_b", "is_left", "id", "copies", "embedding"])

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, copies = (np.asarray(tile.column(c)) for c in ("id", "copies"))
        same = tile.column("tile_a")[0] == tile.column("tile_b")[0]
        vectors = _matrix(tile.column("embedding").chunk(0), dims)
        links, group = _compare_tiles(ids, copies, vectors, np.asarray(tile.column("is_left")), same, axes, threshold)
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "group": ids[group[found]]})

    dealt = led.mapInArrow(deal, f"tile_a int, tile_b int, is_left boolean, id long, copies long, embedding {kind}")
    return dealt.groupBy("tile_a", "tile_b").applyInArrow(compare, "id long, links long, group long")


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``threshold`` (above 0). ``component_id`` is the lowest id reachable over links, and
    ``kept`` marks the row that bears it. Vectors that are null, empty or
    zero, or hold a null or non-finite component, link with nothing. Shorter
    vectors count as ending in zeros. Equal vectors are compared once and
    counted as often as they occur. A row with a null id counts as a link but
    names no component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"))
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", fits) & F.exists("embedding", lambda x: x != 0)
    valid = rows.where(usable)
    classes = cut(valid.groupBy("embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    dims = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    distinct = classes.where("first IS NOT NULL").select(F.col("first").alias("id"), "copies", "embedding")
    found = cut(similar_vectors(distinct, dims, threshold))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("group").alias("b")))
    labels = (
        classes.join(links, F.col("first") == F.col("id"), "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    labelled = valid.join(labels, "embedding").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long"), "id")
    out = labelled.union(alone)
    return out.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
