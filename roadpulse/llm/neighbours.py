"""Nearest neighbours by inner product through multiprobe p-stable hashing.

Vectors are grouped by length, to the nearest power of two, so that a few long ones don't crowd the others together.
Within a group they are lengthened by one component so that all have the same length; the largest inner product is
then the smallest distance. Several tables cut the space into buckets by random Gaussian projections, a p-stable
distribution for this distance. A query visits a table's buckets in the order in which they are likely to hold
its neighbours, until the estimated chance of success is reached, and ranks all vectors found there exactly.

No bucket is capped: crowded ones are dealt to parts, each compared with all the queries that visit the bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.workspace import stage

TABLES = 3
PROJECTIONS = 3
#: Cells of a projection, cut at these places (in vector lengths) around a random shift.
CELL_WIDTH = 1.2
CELLS = 4
#: Estimated chance that one table's visited buckets hold a neighbour.
SUCCESS = 0.75
#: Cosine similarity that neighbours are expected to have at least.
SIMILARITY = 0.4
PART = 20_000
EDGES = np.array([-np.inf, -1, 0, 1, np.inf]) * CELL_WIDTH


@dataclass
class Tables:
    """Random projections and shifts of all tables for vectors of one size and group, and the longest vector's length."""

    length: float
    project: np.ndarray
    shift: np.ndarray

    @classmethod
    def draw(cls, size: int, length: float) -> "Tables":
        random = np.random.default_rng(17)
        return cls(length, random.normal(size=(size + 1, TABLES * PROJECTIONS)), random.uniform(-0.5, 0.5, TABLES * PROJECTIONS) * CELL_WIDTH)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.project).reshape(len(vectors), TABLES, PROJECTIONS)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        vectors = vectors / self.length
        rest = np.sqrt(np.maximum(1 - (vectors ** 2).sum(axis=1), 0))
        places = self.places(np.column_stack((vectors, rest))) + self.shift.reshape(TABLES, PROJECTIONS)
        cells = np.searchsorted(EDGES[1:-1], places, side="right")
        return cells @ CELLS ** np.arange(PROJECTIONS)

    def probes(self, queries: np.ndarray, held: np.ndarray, k: int) -> list[list[list[int]]]:
        """For each query and table the buckets to visit, likeliest first, until they hold k other vectors too.

        held has the number of vectors of each table's buckets.
        """
        unit = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        expected = SIMILARITY * self.places(np.column_stack((unit, np.zeros(len(unit))))) + self.shift.reshape(TABLES, PROJECTIONS)
        spread = np.sqrt(1 - SIMILARITY ** 2)
        below = 1 / (1 + np.exp(-1.702 * np.clip((EDGES - expected[..., None]) / spread, -40, 40)))  # close to the normal distribution
        chances = np.diff(below, axis=-1)
        codes = np.array(list(product(range(CELLS), repeat=PROJECTIONS)))
        chance = np.prod([chances[:, :, i, codes[:, i]] for i in range(PROJECTIONS)], axis=0)
        order = np.argsort(-chance, axis=-1)
        reached = np.cumsum(np.take_along_axis(chance, order, -1), axis=-1)
        numbers = codes @ CELLS ** np.arange(PROJECTIONS)
        sizes = np.cumsum(np.take_along_axis(held[None][..., numbers], order, -1), axis=-1)
        visits = ((reached < SUCCESS) | (sizes < k + 1)).sum(axis=-1) + 1
        return [[numbers[order[q, t, :visits[q, t]]].tolist() for t in range(TABLES)] for q in range(len(queries))]


def matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def by_kind(column: pa.Array, groups: np.ndarray, work: Callable[[int, int, np.ndarray], list]) -> list:
    """What work(size, group, vectors) returns for the vectors of each size and group, in the column's order."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    kinds, out = np.column_stack((np.diff(column.offsets.to_numpy()), groups)), [None] * len(column)
    for size, group in np.unique(kinds, axis=0).tolist():
        places = np.flatnonzero((kinds == (size, group)).all(axis=1))
        for place, result in zip(places, work(size, group, matrix(column.take(pa.array(places))))):
            out[place] = result
    return out


def lengths(column: pa.Array) -> pa.Array:
    """Euclidean lengths, also where squares would leave the range of a double. No vector may be empty or zero."""
    if not len(column):
        return pa.array([], pa.float64())
    starts, values = column.offsets.to_numpy()[:-1] - column.offsets[0].as_py(), column.flatten().to_numpy(zero_copy_only=False)
    most = np.maximum.reduceat(np.abs(values), starts)
    scaled = values / np.repeat(most, np.diff(np.append(starts, len(values))))
    return pa.array(most * np.sqrt(np.add.reduceat(scaled ** 2, starts)))


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda v: v != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k best vectors by inner product, in double precision.

    Both tables have vec_id and embedding; other columns are ignored. A query never finds rows of its own id.
    Equal scores rank the smaller vec_id first; repeated rows of one id count once. Unusable vectors take no part.
    Vectors are compared with those of as many components only. With k candidates or fewer, all are returned.
    """
    fields = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable(F.col("embedding")))
    vectors, queries = fields(vectors), fields(queries)
    vectors, queries = (df.withColumn("size", F.size("embedding")) for df in (vectors, queries))
    vectors = stage(vectors.withColumn("length", F.arrow_udf(lengths, "double")("embedding")), "neighbours").withColumn("group", F.round(F.log2("length")).cast("int"))
    longest = {(r["size"], r["group"]): r["length"] for r in vectors.groupBy("size", "group").agg(F.max("length").alias("length")).collect()}
    if not longest:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    def place(column: pa.Array, groups: pa.Array) -> pa.Array:
        buckets = by_kind(column, groups.to_numpy(), lambda size, group, rows: Tables.draw(size, longest[size, group]).buckets(rows).tolist())
        return pa.array(buckets, pa.list_(pa.int32()))

    placed = (vectors.withColumn("buckets", F.arrow_udf(place, "array<int>")("embedding", "group"))
              .select("vec_id", "embedding", "size", "group", F.posexplode("buckets").alias("table", "bucket")))
    bucket = ["size", "group", "table", "bucket"]
    held = {kind: np.zeros((TABLES, CELLS ** PROJECTIONS), np.int64) for kind in longest}
    for r in placed.groupBy(*bucket).agg(F.count_distinct("vec_id").alias("n")).collect():
        held[r["size"], r["group"]][r["table"], r["bucket"]] = r["n"]

    def visit(column: pa.Array, groups: pa.Array) -> pa.Array:
        def probes(size: int, group: int, rows: np.ndarray) -> list:
            return Tables.draw(size, longest[size, group]).probes(rows, held[size, group], k)

        return pa.array(by_kind(column, groups.to_numpy(), probes), pa.list_(pa.list_(pa.int32())))

    # A query looks into every group of its size; there are few, as each spans a factor of two.
    groups = F.create_map(*(F.lit(v) for size in {s for s, _ in longest} for v in (size, [g for s, g in longest if s == size])))
    asked = queries.withColumn("group", F.explode(F.try_element_at(groups, F.col("size"))))
    visits = (asked.withColumn("buckets", F.arrow_udf(visit, "array<array<int>>")("embedding", "group"))
              .select(F.col("vec_id").alias("query_id"), "embedding", "size", "group", F.posexplode("buckets").alias("table", "visited"))
              .withColumn("bucket", F.explode("visited")).drop("visited"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        # One row for each bucket: their number is fixed by the constants above and the sizes and groups that occur.
        return F.broadcast(rows.groupBy(*bucket).agg(F.ceil(F.count("*") / PART).cast("int").alias(name)))

    sized = lambda rows: rows.join(parts(placed, "v"), bucket).join(parts(visits, "q"), bucket)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    keys = [*bucket, "v_part", "q_part"]
    left = sized(placed).withColumn("v_part", own("vec_id", "v")).withColumn("q_part", every("q")).select(*keys, "vec_id", "embedding")
    right = sized(visits).withColumn("q_part", own("query_id", "q")).withColumn("v_part", every("v")).select(*keys, "query_id", "embedding")

    def rank(found: pa.Table, asked: pa.Table) -> pa.Table:
        return best(found, asked, k)

    schema = "query_id long, vec_id long, score double"
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(rank, schema)
    unique = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return unique.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(found: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """Each query's k best rows of one bucket: equal scores rank the smaller id first."""
    out = {"query_id": [np.empty(0, np.int64)], "vec_id": [np.empty(0, np.int64)], "score": [np.empty(0)]}
    if len(found) and len(asked):
        ids, rows = candidates(found["vec_id"].to_numpy(), matrix(found["embedding"]), k)
        lengths = np.linalg.norm(rows, axis=1)
        names, queries = asked["query_id"].to_numpy(), matrix(asked["embedding"])
        for at in range(0, len(queries), 128):
            name, query = names[at:at + 128], queries[at:at + 128]
            # A matrix product may sum each score in another order. Whatever can be among the best within its error is scored again.
            scores = query @ rows.T
            scores[name[:, None] == ids] = -np.inf
            error = 4 * rows.shape[1] * np.finfo(float).eps * np.linalg.norm(query, axis=1)[:, None] * lengths
            least = np.partition(scores - error, -k, axis=1)[:, [-k]] if len(ids) > k else -np.inf
            asker, row = np.nonzero((scores + error >= least) & (scores > -np.inf))
            exact = np.concatenate([(query[asker[i:i + 50_000]] * rows[row[i:i + 50_000]]).sum(axis=1) for i in range(0, len(row), 50_000)] or [np.empty(0)])
            order = np.lexsort((ids[row], -exact, asker))
            asker, row, exact = asker[order], row[order], exact[order]
            keep = np.arange(len(asker)) - np.searchsorted(asker, asker) < k
            for column, values in zip(out.values(), (name[asker], ids[row], exact)):
                column.append(values[keep])
    return pa.table({name: np.concatenate(blocks) for name, blocks in out.items()})


def candidates(ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order with their vectors, each id once; of equal vectors the first k + 1, as no query returns more."""
    ids, first = np.unique(ids, return_index=True)
    rows = np.ascontiguousarray(rows[first])
    _, group = np.unique(rows.view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    nth = np.arange(len(ids)) - np.searchsorted(group[order], group[order])
    kept = np.sort(order[nth <= k])
    return ids[kept], rows[kept]
