"""Clusters of 64-component vectors around centroids (Lloyd's rounds), exact in integers.

The nearest centroid is found by progressive search. A Walsh-Hadamard transform, which keeps squared distances
up to the factor 64, gathers much of what tells vectors apart in a few coarse coefficients. Differences are
summed from coarse to fine, and a centroid whose sum is strictly worse than a whole distance already known is
dropped; what is left goes through all 64 coefficients.

Each round is one pass over the table: tasks reduce their rows to one sum per centroid and component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 64
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Components must be smaller than this, so that every squared distance fits into 64 bits.
TOO_LARGE = 2 ** 27 // SCALE
#: From this size on (scaled), distances are summed in unbounded integers.
LARGE = 2 ** 24
#: Coefficients added between two looks at which centroids are still in question.
STEPS = (0, 1, 2, 4, 8, 16, 32, 64)


def sign_changes(row: int) -> int:
    signs = [(row & at).bit_count() % 2 for at in range(WIDTH)]
    return sum(a != b for a, b in zip(signs, signs[1:]))


COARSE_TO_FINE = np.argsort([sign_changes(row) for row in range(WIDTH)])


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, coarse to fine."""
    found = vectors
    for half in (1, 2, 4, 8, 16, 32):
        pairs = found.reshape(len(vectors), -1, 2, half)
        found = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(vectors), WIDTH)
    return found[:, COARSE_TO_FINE]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and the squared distance to it."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= LARGE:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    vectors, centroids = transform(vectors), transform(centroids)
    guess = ((vectors[:, None, :4] - centroids[None, :, :4]) ** 2).sum(axis=2).argmin(axis=1)
    known = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    row, place = (index.ravel() for index in np.indices((len(vectors), len(centroids))))
    total = np.zeros(len(row), vectors.dtype)
    for start, end in zip(STEPS, STEPS[1:]):
        total = total + ((vectors[row, start:end] - centroids[place, start:end]) ** 2).sum(axis=1)
        left = total <= known[row]
        row, place, total = row[left], place[left], total[left]
    distances = np.full((len(vectors), len(centroids)), known.max(initial=0) + 1, vectors.dtype)
    distances[row, place] = total
    return distances.argmin(axis=1), (distances.min(axis=1, initial=None if len(centroids) else 0) // WIDTH).astype(np.int64)


def scaled(vectors: pa.Array) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64).reshape(-1, WIDTH)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it has 64 components, each a number smaller than TOO_LARGE."""
    return F.coalesce((F.size(vector) == WIDTH) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False))), F.lit(False))


@dataclass
class Clusters:
    """Centroids (one row each, scaled), and the number of vectors and sum of squared distances of each."""

    centroids: np.ndarray
    sizes: list[int]
    inertia: list[int]


def tally(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sums over each centroid's vectors: of the 64 components, of ones, and of squared distances."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), WIDTH + 2), object)
        for batch in batches:
            rows = scaled(batch.column(0))
            place, distance = nearest(rows, centroids)
            for at in np.unique(place):
                mine = place == at
                sums[at] += np.array([*rows[mine].sum(axis=0).tolist(), int(mine.sum()), sum(distance[mine].tolist())], object)
        place, part = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place.ravel(), pa.int32()), pa.array(part.ravel(), pa.int32()), pa.array(map(str, sums.ravel()), pa.string())], ["place", "part", "total"])

    found = np.zeros((len(centroids), WIDTH + 2), object)
    parts = vectors.mapInArrow(reduce, "place int, part int, total string")
    for row in parts.groupBy("place", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        found[row.place, row.part] = int(row.total)
    return found


def fit(vectors: DataFrame, column: str, start: DataFrame, rounds: int = 10) -> Clusters:
    """Move the centroids to the rounded-down mean of their vectors, ``rounds`` times or until none moves.

    ``start`` holds the first centroids in order, in a column of the same name. Empty clusters keep their centroid.
    The driver holds the centroids only.
    """
    given = [row[0] for row in start.select(column).collect()]
    centroids = np.floor(np.array(given, np.float64).reshape(-1, WIDTH) * SCALE).astype(np.int64)
    used = vectors.where(usable(F.col(column))).select(column)
    sums = tally(used, centroids)
    for _ in range(rounds):
        moved = np.array([[total // s[WIDTH] for total in s[:WIDTH]] if s[WIDTH] else c for s, c in zip(sums, centroids)], np.int64).reshape(-1, WIDTH)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
        sums = tally(used, centroids)
    return Clusters(centroids, sums[:, WIDTH].tolist(), sums[:, WIDTH + 1].tolist())


def assign(vector: Column, clusters: Clusters) -> Column:
    """The nearest centroid's number and the squared distance to it, for usable vectors."""

    def find(vectors: pa.Array) -> pa.Array:
        place, distance = nearest(scaled(vectors), clusters.centroids)
        return pa.StructArray.from_arrays([pa.array(place, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    return F.arrow_udf(find, "cluster int, distance long")(vector)


def first_by_hash(vectors: DataFrame, key: str, column: str, count: int, seed: int) -> DataFrame:
    """A repeatable choice of ``count`` usable vectors, in order of the hash of seed and key (ties: by content)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return vectors.where(usable(F.col(column))).orderBy(digest.asc_nulls_last(), column).limit(count)


def cluster(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", count: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Every usable vector's key, cluster, distance, cluster_inertia, inertia and centroid (array<long>, scaled).

    Vectors that are null, of another length, or hold a component that is null, no finite number or 131,072 or more in
    size are left out. Repeated rows are kept, each as a vector of its own; with fewer than ``count`` vectors there are
    fewer clusters, with none the result is empty. Other columns are ignored.
    """
    clusters = fit(vectors, column, first_by_hash(vectors, key, column, count, seed), rounds)
    found = vectors.where(usable(F.col(column))).select(key, assign(F.col(column), clusters).alias("found"))
    per_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("found.cluster"))
    centroid = F.split(per_cluster([",".join(map(str, c)) for c in clusters.centroids.tolist()], "string"), ",").cast("array<long>")
    return found.select(
        key, "found.cluster", "found.distance", per_cluster(clusters.inertia, "long").alias("cluster_inertia"),
        F.lit(sum(clusters.inertia)).cast("long").alias("inertia"), centroid.alias("centroid"))
