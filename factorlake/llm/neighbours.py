"""Find the nearest vectors of many queries with several shifted space-filling curves.

Each curve projects the vectors to a few random directions, shifts the grid, and
orders the cells along a Hilbert curve, on which near points tend to be close. The
order is cut into ranges of about equal size, none of them empty; a query is compared
with the ranges around its own on every curve, and the finds of all curves are merged and ranked by the
exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from .text import mix

CURVES = 16
DIRECTIONS = 6
GRID_BITS = 10

# Ranges that each curve is cut into at most, and how many of them a query looks at on either side of its own.
RANGES = 48
REACH = 3

# Vectors and queries that meet in one group; fuller ranges are compared block by block.
# A table of no more vectors is compared as a whole.
BLOCK_ROWS = 10_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve through a grid of ``2 ** bits`` cells a side.

    ``cells`` has one column per dimension. Skilling's method: undo the curve's turns
    from the coarsest bit down, then read the bits of all dimensions in turn.
    """
    axes = [column.astype(np.uint64) for column in cells.T]
    bit = np.uint64(1 << (bits - 1))
    one = np.uint64(1)
    while bit > one:
        low = bit - one
        for at in range(len(axes)):
            turned = (axes[at] & bit) > 0
            swap = np.where(turned, np.uint64(0), (axes[0] ^ axes[at]) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            axes[at] = axes[at] ^ swap if at else axes[0]
        bit >>= one
    for at in range(1, len(axes)):
        axes[at] = axes[at] ^ axes[at - 1]
    flip, bit = np.zeros_like(axes[0]), np.uint64(1 << (bits - 1))
    while bit > one:
        flip = np.where((axes[-1] & bit) > 0, flip ^ (bit - one), flip)
        bit >>= one
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << one) | (((axis ^ flip) >> np.uint64(level)) & one)
    return key


class Curves:
    """The projections and shifts of all curves, fitted to the mean and spread of the vectors."""

    def __init__(self, mean: np.ndarray, spread: float, count: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        directions = min(DIRECTIONS, len(mean))
        self.mean, self.spread = mean, spread or 1.0
        self.axes = [np.linalg.qr(draw.normal(size=(len(mean), directions)))[0] for _ in range(count)]
        self.shifts = draw.uniform(-0.1, 0.1, size=(count, directions))
        self.bounds: list[np.ndarray] = []

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        """Places of the vectors on a curve; the grid covers 3.5 times the spread on either side of the mean."""
        at = ((vectors - self.mean) @ self.axes[curve] / self.spread / 3.5 + 1) / 2 + self.shifts[curve]
        cells = np.clip(at * (1 << GRID_BITS), 0, (1 << GRID_BITS) - 1)
        return hilbert_keys(cells.astype(np.int64), GRID_BITS).view(np.int64)

    def ranges(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.bounds[curve], self.keys(vectors, curve), side="right")


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that take part.

    Left out are null and empty vectors, those of zeros, those with null or
    non-finite components, and those of another length than most.
    """
    fine = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    length = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("embedding") == (length.n if length else 0))


def fit_curves(vectors: DataFrame, count: int) -> Curves | None:
    """Fit the curves to all vectors and cut each into filled ranges; None if there are no vectors.

    A place on a curve that many vectors share makes one large range.
    """
    each = vectors.select(F.posexplode("embedding").alias("at", "x"))
    stats = each.groupBy("at").agg(F.avg("x").alias("mean"), F.var_pop("x").alias("spread")).orderBy("at").collect()
    if not stats:
        return None
    curves = Curves(np.array([row.mean for row in stats]), float(np.sqrt(np.mean([row.spread for row in stats]))), count)

    def run(batches):
        for batch in batches:
            found = _matrix(batch.column("embedding"))
            for curve in range(count):
                keys = pa.array(curves.keys(found, curve))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), curve)), keys], ["curve", "key"])

    cuts = [nth / RANGES for nth in range(1, RANGES)]
    keyed = vectors.select("embedding").mapInArrow(run, "curve long, key long")
    ends = [F.percentile_approx("key", cuts, 100 * RANGES).alias("cuts"), F.min("key").alias("least")]
    rows = keyed.groupBy("curve").agg(*ends).orderBy("curve").collect()
    curves.bounds = [np.unique([cut for cut in row.cuts if cut > row.least]).astype(np.int64) for row in rows]
    return curves


def range_sizes(vectors: DataFrame, curves: Curves) -> np.ndarray:
    """How many vectors each range of each curve holds."""

    def run(batches):
        for batch in batches:
            found = _matrix(batch.column("embedding"))
            for curve in range(len(curves.bounds)):
                counts = np.bincount(curves.ranges(found, curve), minlength=RANGES)
                columns = [np.full(RANGES, curve), np.arange(RANGES), counts]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["curve", "at", "n"])

    sizes = np.zeros((len(curves.bounds), RANGES), dtype=np.int64)
    counted = vectors.select("embedding").mapInArrow(run, "curve long, at long, n long")
    for curve, at, size in counted.groupBy("curve", "at").agg(F.sum("n")).collect():
        sizes[curve, at] = size
    return sizes


def _dealt(vectors: DataFrame, curves: Curves, reach: int, row_blocks: np.ndarray, query_blocks: np.ndarray, query: bool) -> DataFrame:
    """Copies of each vector for every group it takes part in: range, block of vectors and block of queries.

    The blocks are given for each range of each curve.
    """
    own_blocks, other_blocks = (query_blocks, row_blocks) if query else (row_blocks, query_blocks)

    def run(batches):
        for batch in batches:
            found = _matrix(batch.column("embedding"))
            drawn = mix(batch.column("vec_id").to_numpy().view(np.uint64))
            for curve in range(len(curves.bounds)):
                at = curves.ranges(found, curve)
                for step in range(-reach, reach + 1):
                    near = np.flatnonzero((at + step >= 0) & (at + step <= len(curves.bounds[curve])))
                    place = at[near] + step
                    own = (drawn[near] % own_blocks[curve, place].astype(np.uint64)).astype(np.int64)
                    for other in range(other_blocks[curve, place].max(initial=0)):
                        met = other < other_blocks[curve, place]
                        rows, asked = (other, own[met]) if query else (own[met], other)
                        group = (curve * RANGES + place[met]) * row_blocks.max() + rows
                        group = group * query_blocks.max() + asked
                        part = batch.take(pa.array(near[met]))
                        yield pa.RecordBatch.from_arrays([pa.array(group), *part.columns], ["group", "vec_id", "embedding"])

    return vectors.mapInArrow(run, "group long, vec_id long, embedding array<double>")


def closest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Query number, vector id and distance of the ``count`` nearest vectors of each query; ties go to the smaller id."""
    found = []
    square = (vectors**2).sum(axis=1)
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        own = (part**2).sum(axis=1)
        rough = own[:, None] + square - 2 * part @ vectors.T
        last = min(count, len(ids)) - 1
        # the short formula rounds, so it only chooses whom to measure exactly
        limit = np.partition(rough, last, axis=1)[:, last] + 1e-9 * (own + square.max())
        query, at = np.nonzero(rough <= limit[:, None])
        exact = np.sqrt(((part[query] - vectors[at]) ** 2).sum(axis=1))
        order = np.lexsort((ids[at], exact, query))
        query, at, exact = query[order], at[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        near = place < count
        found.append((query[near] + start, ids[at[near]], exact[near]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, curves: int = CURVES, reach: int = REACH) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for each query, by Euclidean distance.

    ``queries`` holds ``vec_id`` and ``embedding`` like ``vectors``; a query is never its
    own neighbour. Ties go to the smaller ``vec_id``. Vectors that ``usable`` leaves out
    take no part on either side. Of equal vectors only the ``count + 1`` smallest ids
    can be in an answer, and equal queries are searched once, so many copies of one
    vector cost no more than a few. Up to ``BLOCK_ROWS`` vectors are all compared, so the
    answer is exact, and a query gets every other vector if there are fewer than
    ``count``. In larger tables, on vectors without any structure, 16 curves and
    a seventh of the rows on each find nine in ten true neighbours; structured ones need
    less. Other columns are not read. Empty tables give an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    kept = kept.drop("copy").checkpoint()
    asked = usable(queries).checkpoint()
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding").checkpoint()
    # with more vectors than this, every range holds enough for an answer
    few = kept.count() <= max(BLOCK_ROWS, RANGES * (count + 1))
    fitted = fit_curves(kept, 1 if few else curves)
    found_type = "asked long, vec_id long, score double"
    if fitted is None:
        found = vectors.sparkSession.createDataFrame([], found_type)
    else:
        if few:
            fitted.bounds = [np.zeros(0, dtype=np.int64)]
        asking = np.pad(range_sizes(distinct, fitted), ((0, 0), (reach, reach)))
        asking = sum(asking[:, step : step + RANGES] for step in range(2 * reach + 1))
        row_blocks, query_blocks = (
            np.maximum(-(-sizes // BLOCK_ROWS), 1) for sizes in (range_sizes(kept, fitted), asking)
        )

        def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(rows) or not len(queries):
                return pa.table({name: pa.array([], kind) for name, kind in zip(names, types)})
            near = closest(
                _matrix(queries.column("embedding").combine_chunks()),
                rows.column("vec_id").to_numpy(),
                _matrix(rows.column("embedding").combine_chunks()),
                count + 1,
            )
            return pa.table([queries.column("vec_id").to_numpy()[near[0]], near[1], near[2]], names=names)

        names, types = ["asked", "vec_id", "score"], [pa.int64(), pa.int64(), pa.float64()]
        rows = _dealt(kept, fitted, 0, row_blocks, query_blocks, query=False)
        probes = _dealt(distinct, fitted, reach, row_blocks, query_blocks, query=True)
        found = rows.groupBy("group").cogroup(probes.groupBy("group")).applyInArrow(run, found_type).distinct()
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1).drop("rank").checkpoint()
    names = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(
        distinct.select(F.col("vec_id").alias("asked"), "embedding"), "embedding"
    )
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        names.select("query_id", "asked")
        .join(found, "asked")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbour_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector among all vectors."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
