"""Centroid clustering that compares each vector only with centroids that can be the nearest.

Vectors are put in order along a Hilbert curve and cut into blocks of close
neighbours, each with the least and greatest value of every component.  The
distances from that box to the centroids rule out those that cannot be nearest
to any vector of the block; a block left with one candidate is assigned without a look at its
vectors.  The rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import written
from shelfwise.llm.vectors import matrix, products, whole

#: Vectors of a block.
BLOCK = 256
#: Bits of the curve for each component.
BITS = 2


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` on the Hilbert curve through a grid of ``2**bits`` cells a side.

    Follows Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in x:
            turned = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & low).astype(np.uint32)
            axis ^= swapped
            x[0] ^= np.where(turned, low, swapped)
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> np.uint32(bit)) & np.uint32(1) == 1, (1 << bit) - 1, 0).astype(np.uint32)
    x ^= flips
    planes = [(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return [key.tobytes() for key in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of the box from ``low`` to ``high``.

    One is out when even the corner that lies furthest its way is closer to the centroid next to the box's middle.
    """
    squares = (centroids**2).sum(axis=1)
    close = int((squares - centroids @ (low + high)).argmin())
    way = centroids - centroids[close]
    lead = 2 * (np.where(way > 0, high, low) * way).sum(axis=1) - squares + squares[close]
    return np.flatnonzero(lead >= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid ``among`` some, the smaller on ties, and its squared distance, for each vector."""
    chosen = centroids[among]
    squares = (vectors**2).sum(axis=1)[:, None] + (chosen**2).sum(axis=1)
    distances = squares - 2 * products(vectors, chosen).astype(np.int64)
    best = distances.argmin(axis=1)
    return among[best], distances[np.arange(len(vectors)), best]


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Columns ``ids``, ``vectors`` end to end, ``low``, ``high`` and ``total`` of each block of neighbours."""
    def mean_of(value: Callable[[Column], Column]) -> Column:
        return F.avg(F.aggregate("vector", F.lit(0.0), lambda total, x: total + value(x.cast("double"))) / F.size("vector"))

    spread = vectors.agg(mean_of(lambda x: x), mean_of(lambda x: x * x)).first()
    mean = spread[0] or 0.0
    step = max(1.0, ((spread[1] or 0.0) - mean**2) ** 0.5)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor((matrix(batch.column(1)) - mean) / step).clip(-(2 ** (BITS - 1)), 2 ** (BITS - 1) - 1)
            keys = hilbert_keys(cells + 2 ** (BITS - 1), BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["id", "vector", "key"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                rows = matrix(part.column(1))
                columns = [part.column(0).to_numpy(), rows.ravel(), rows.min(axis=0), rows.max(axis=0), rows.sum(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], pa.list_(pa.int64())) for c in columns], names=["ids", "vectors", "low", "high", "total"])

    along = written(vectors.mapInArrow(keyed, "id long, vector array<int>, key binary"), "curve")
    return along.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "vector").mapInArrow(
        packed, "ids array<long>, vectors array<long>, low array<long>, high array<long>, total array<long>")


def blocks_of(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple]:
    """Each block of a batch with its candidate centroids."""
    ids, vectors, *rest = batch.columns
    for i, (low, high, total) in enumerate(zip(*map(matrix, rest), strict=True)):
        yield ids[i].values.to_numpy(), vectors[i].values, total, candidates(low, high, centroids)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean, rounded down, of the vectors nearest to it; one without vectors stays."""
    count, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            for ids, vectors, total, among in blocks_of(batch, centroids):
                if len(among) == 1:
                    sums[among[0]] += np.append(total, len(ids))
                else:
                    rows = vectors.to_numpy().reshape(len(ids), width)
                    cluster, _ = nearest(rows, centroids, among)
                    np.add.at(sums, cluster, np.column_stack([rows, np.ones(len(ids), np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(count), pa.int32()), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "sums"])

    sums = blocks.mapInArrow(summed, "cluster int, sums array<long>").groupBy("cluster").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")).collect()
    centroids = centroids.copy()
    for cluster, (*total, members) in sums:
        if members:
            centroids[cluster] = [x // members for x in total]
    return centroids


def centroid_clusters(
    rows: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
) -> DataFrame:
    """Columns ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    ``rows`` has ``vec_id`` and ``embedding``.  Components times ``scale`` are
    rounded down, and all that follows is exact.  Centroids start as the
    ``clusters`` vectors whose ids, after ``seed``, have the smallest digests,
    and take ``rounds`` steps.  Ties go to the smaller number.

    Only vectors of ``width`` components, none null or not finite, take part, and
    only with an id; a row that repeats another counts again.  Fewer vectors than
    ``clusters`` give fewer centroids.  A sum of distances beyond 64 bits is null.
    """
    spark = rows.sparkSession
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), whole(F.col("embedding"), scale).alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") == width))
    starts = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(clusters)
    centroids = np.array([row.vector for row in starts.collect()], np.int64).reshape(-1, width)
    blocks = written(in_blocks(vectors), "vector_blocks")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(blocks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, _, among in blocks_of(batch, centroids):
                cluster, distance = nearest(vectors.to_numpy().reshape(len(ids), width), centroids, among)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    found = written(blocks.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).cast("string")).collect())
    sums = [int(inertia.get(i, 0)) for i in range(len(centroids))]
    sums, total = [[x if x < 2**63 else None for x in part] for part in (sums, [sum(sums)])]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    each = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(zip(sums, total * len(sums), digests, strict=True))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
