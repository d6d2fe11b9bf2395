"""Vectors clustered around centroids, each vector's nearest found by Orchard's search.

Every centroid has a list of the others, the nearest first. The search for a vector starts
at some centroid and goes through its list. Whenever one that is closer to the vector
turns up, the search goes on in that one's list; those already seen are skipped. It ends at
a centroid more than twice as far from the current one as the vector is, since none from
there on can be closer. All arithmetic is on whole numbers, so results are exact and don't
depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import quoted
from .storage import stored

#: Largest whole number a component may have, so that distances fit into a long.
LARGEST = 1 << 26
#: Start vectors are looked for among about this many per centroid, chosen by their hash.
DRAWN_PER_CENTROID = 4


class CentroidSearch:
    """The centroids with, for each, the others in order of distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smallest on ties, and the squared distance to it."""
        n, others = len(vectors), self.order.shape[1]
        current, place = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        seen = np.zeros((n, others + 1), dtype=bool)
        seen[:, 0] = True
        open_ = np.arange(n if others else 0)
        while len(open_):
            open_ = open_[place[open_] < others]
            open_ = open_[self.gaps[current[open_], place[open_]] <= 4 * distance[open_]]
            other = self.order[current[open_], place[open_]]
            place[open_] += 1
            fresh = ~seen[open_, other]
            at, other = open_[fresh], other[fresh]
            seen[at, other] = True
            found = ((vectors[at] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (found < distance[at]) | ((found == distance[at]) & (other < current[at]))
            at = at[closer]
            current[at], distance[at], place[at] = other[closer], found[closer], 0
        return current, distance


def whole_vectors(rows: DataFrame, size: int, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and ``vector`` of ``size`` whole numbers: each component times ``scale``, rounded down.

    Left out are vectors that are null or of another size, and those with a component that
    is null, not finite or, once scaled, beyond 2^26.
    """
    usable = F.forall("v", lambda x: F.coalesce(F.abs(x) < LARGEST / scale, F.lit(False)))
    kept = rows.select(quoted(vec_id).alias("vec_id"), quoted(vector).cast("array<double>").alias("v")).where((F.size("v") == size) & usable)
    return kept.select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def start_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of "seed:id", in that order; those without an id never start a cluster."""
    hashed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("h"), "vector").where("h is not null")
    # Hashes are spread evenly: a bound on them keeps all but a few vectors away from the sort.
    drawn, total = DRAWN_PER_CENTROID * count, vectors.count()
    while True:
        few = hashed if drawn >= total else hashed.where(F.col("h") < f"{drawn * 2**256 // total:064x}")
        found = few.orderBy("h", "vector").limit(count).collect()
        if len(found) == count or drawn >= total:
            return np.array([r.vector for r in found], dtype=np.int64)
        drawn *= 4


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance (squared) of each vector."""
    search = CentroidSearch(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = search.nearest(_matrix(batch, search))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = dict(vectors.dtypes)["vec_id"]
    return vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long")


def move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    search = CentroidSearch(centroids)
    count, size = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sums = np.zeros(count, dtype=np.int64), np.zeros((count, size), dtype=np.int64)
        for batch in batches:
            matrix = _matrix(batch, search)
            cluster, _ = search.nearest(matrix)
            held += np.bincount(cluster, minlength=count)
            for i in np.unique(cluster):
                sums[i] += matrix[cluster == i].sum(axis=0)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(summed, "cluster long, n long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *totals).collect():
        moved[cluster] = [int(s) // n for s in sums]
    return moved


def cluster_vectors(rows: DataFrame, count: int, rounds: int, size: int = 64, scale: int = 256, seed: int = 2, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance of each usable vector, and the final centroids.

    ``rounds`` times the centroids move to the mean of their vectors. See ``whole_vectors``
    for what is left out. Fewer vectors than ``count`` make fewer clusters, none an empty
    table. Repeated rows count each.
    """
    vectors = stored(whole_vectors(rows, size, scale, vec_id, vector), "vectors")
    centroids = start_centroids(vectors, count, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    for _ in range(rounds):
        centroids = move(vectors, centroids)
    return assign(vectors, centroids), centroids


def _matrix(batch: pa.RecordBatch, search: CentroidSearch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, search.centroids.shape[1])
