"""Centroid clustering of vectors on packed bit planes.

Components become whole numbers, ``floor(scale * x)``.  Bit i of all 64 components
of a vector is packed into one 64-bit word, its plane i; planes are in two's
complement, so the last one counts negatively.  The dot product with a centroid
is then the weighted sum of ``popcount(plane_i AND centroid_plane_j)``: exact, like the
distances, cluster sums and new centroids derived from it.

Only vectors with exactly 64 components, none NULL, NaN or infinite, take part;
others have no row in the result.  Components beyond ``LIMIT`` count as the limit, so that
every distance fits a long.  Repeated rows each count.  With fewer vectors than
clusters every vector starts a centroid; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.stored import stored

WIDTH = 64
LIMIT = 1 << 27
LARGEST_LONG = (1 << 63) - 1


def to_planes(values: np.ndarray) -> np.ndarray:
    """Two's complement bit planes ``(rows, planes)`` of whole numbers ``(rows, 64)``."""
    highest = int(max(values.max(initial=0), -1 - values.min(initial=0)))
    bits = np.arange(highest.bit_length() + 1)
    set_bits = (values[:, None, :] >> bits[:, None] & 1).astype(np.uint8)
    return np.packbits(set_bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that :func:`to_planes` packed."""
    values = np.zeros((len(planes), WIDTH), np.int64)
    for weight, plane in zip(_weights(planes), planes.T, strict=True):
        packed = np.ascontiguousarray(plane, dtype="<u8").view(np.uint8).reshape(-1, 8)
        values += weight * np.unpackbits(packed, axis=1, bitorder="little").astype(np.int64)
    return values


def _weights(planes: np.ndarray) -> list[int]:
    count = planes.shape[1]
    return [-(1 << i) if i == count - 1 else 1 << i for i in range(count)]


def dot_products(planes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact dot products ``(rows, centroids)`` of two sets of planes."""
    dots = np.zeros((len(planes), len(centroids)), np.int64)
    for a, plane in zip(_weights(planes), planes.T, strict=True):
        for b, other in zip(_weights(centroids), centroids.T, strict=True):
            dots += a * b * np.bitwise_count(plane[:, None] & other[None, :]).astype(np.int64)
    return dots


def _read_planes(column: pa.ListArray) -> np.ndarray:
    """Planes of a batch; rows with fewer planes repeat their last one, which
    keeps a two's complement number as it is."""
    ends = column.offsets.to_numpy()
    flat = column.values.to_numpy().view(np.uint64)
    lengths = np.diff(ends)
    at = np.minimum(np.arange(lengths.max(initial=1)), lengths[:, None] - 1)
    return flat[ends[:-1, None] + at]


def _pack(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            scaled = np.floor(np.clip(vectors.astype(np.float64), -LIMIT, LIMIT) * scale)
            values = np.clip(scaled, -LIMIT, LIMIT).astype(np.int64)
            planes = to_planes(values)
            starts = np.arange(0, planes.size + 1, planes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(starts, planes.view(np.int64).ravel()),
                 pa.array((values * values).sum(axis=1))], ["id", "planes", "square"])
    return rows


def _nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the smaller one on ties) and the squared distance."""
    far = (centroids * centroids).sum(axis=1) - 2 * dot_products(planes, to_planes(centroids))
    cluster = far.argmin(axis=1)
    return cluster, squares + far[np.arange(len(far)), cluster]


def _cluster_sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per cluster and task: its members and their componentwise sums."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            planes = _read_planes(batch.column("planes"))
            cluster, _ = _nearest(planes, batch.column("square").to_numpy(), centroids)
            members += np.bincount(cluster, minlength=len(centroids))
            values = from_planes(planes)
            for c in np.unique(cluster):
                totals[c] += values[cluster == c].sum(axis=0)
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "members": members[used],
                                          "totals": pa.array(totals[used].tolist(), pa.list_(pa.int64()))})
    return rows


def _assign(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = _nearest(_read_planes(batch.column("planes")), batch.column("square").to_numpy(), centroids)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "cluster": cluster.astype(np.int32),
                                              "distance": distance})
    return rows


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its members' mean; those without members stay.

    Whatever the number of vectors, the driver receives one row per cluster."""
    exact = F.col("total").cast("decimal(38,0)")
    sums = (packed.mapInArrow(_cluster_sums(centroids), "cluster int, members long, totals array<long>")
            .select("cluster", "members", F.posexplode("totals").alias("at", "total"))
            .groupBy("cluster", "at").agg(F.sum("members").alias("members"), F.sum(exact).alias("total")))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.at] = int(row.total) // row.members
    return moved


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: str = "3") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` of every usable vector.

    Centroids start as the ``clusters`` vectors whose ``sha256(seed:id)`` is smallest.
    ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its sums over the
    cluster and over all, and ``centroid`` lists the final centroid's components."""
    values = F.col("vector")
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
              .where((F.size(values) == WIDTH) & ~broken))
    packed = stored(usable.mapInArrow(_pack(scale), "id long, planes array<long>, square long"), "bit-planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "square", "planes").limit(clusters).collect()
    schema = "cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        empty = packed.sparkSession.createDataFrame([], f"id long, cluster int, distance long, {schema}")
        return empty.withColumnRenamed("id", id_column)
    centroids = np.concatenate([from_planes(np.array([r.planes], np.int64).view(np.uint64)) for r in first])
    for _ in range(rounds):
        before, centroids = centroids, _moved(packed, centroids)
        if (before == centroids).all():  # every later round would repeat this one
            break
    assigned = stored(packed.mapInArrow(_assign(centroids), "id long, cluster int, distance long"), "assigned")
    spread = {r.cluster: int(r.spread) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    fits = lambda total: min(total, LARGEST_LONG)
    rows = [(c, fits(total), fits(sum(spread.values())), centroids[c].tolist()) for c, total in spread.items()]
    summary = packed.sparkSession.createDataFrame(rows, f"cluster int, {schema}")
    return (assigned.join(F.broadcast(summary), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def centroid_digest(components: str = "centroid") -> Column:
    """Lower-case hex SHA-256 of a centroid's components, written as whole numbers joined by commas."""
    return F.sha2(F.array_join(F.transform(components, lambda x: x.cast("string")), ","), 256)

