"""Cluster vectors around centroids, scanning again only those that may have changed sides.

Vectors are packed into blocks. When a vector is scanned, the gap between its distance to the nearest
centroid and to the second nearest says how far centroids may move before another can be nearer. Every
cluster of a block keeps a heap of these gaps, offset by how far the centroids had drifted when the
gap was measured: so the heap needs no update when they drift further, and the vectors whose gap has
expired are at its top. Only these are popped, scanned exactly and pushed to the heap of their cluster.
A heap is held as an ascending array, whose top is a prefix.

All sums and distances are whole numbers, so results don't depend on how the vectors are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import arrow_schema, reliable, stored

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 16, 3, 64, 64, 1
#: Vectors of a block.
BLOCK = 32_768
#: Scaled components are held within this, so that every squared distance of 64 of them is a long.
LARGEST = 2**27
#: Relative error allowed for when distances are compared as floating-point numbers.
SLACK = 1e-9


def whole_numbers(components: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(components.astype(float) * scale), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of x to all centroids."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    if x.shape[1] * int(largest) ** 2 >= 2**50:  # a product could lose digits as a floating-point number
        return np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
    product = x.astype(float) @ centroids.T.astype(float)
    return (x**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * product.astype(np.int64)


def scan(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the first of equally near ones) and its gap to the next."""
    far = squared_distances(x, centroids)
    cluster = far.argmin(1)
    if len(centroids) == 1:
        return cluster, np.full(len(x), np.inf)
    best, second = np.sqrt(np.partition(far, 1, axis=1)[:, :2].astype(float)).T
    return cluster, second - best - SLACK * (second + best)


@dataclass
class Block:
    """Packed vectors, and for each cluster its members' places, in the order of their offset gaps."""

    vectors: np.ndarray
    members: list[np.ndarray]
    gaps: list[np.ndarray]
    sums: np.ndarray  # per cluster, all components and the number of vectors

    @classmethod
    def new(cls, vectors: np.ndarray, clusters: int) -> Block:
        """All vectors start in the first cluster, with an expired gap."""
        none = clusters - 1
        sums = np.zeros((clusters, vectors.shape[1] + 1), np.int64)
        sums[0] = [*vectors.sum(0), len(vectors)]
        members = [np.arange(len(vectors), dtype=np.int32), *[np.empty(0, np.int32)] * none]
        return cls(vectors, members, [np.full(len(vectors), -np.inf), *[np.empty(0)] * none], sums)

    def move(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Assign all vectors anew, now that each cluster's gaps have shrunk by its drift in all."""
        expired = [int(np.searchsorted(g, d, "right")) for g, d in zip(self.gaps, drift, strict=True)]
        popped = np.concatenate([m[:n] for m, n in zip(self.members, expired, strict=True)])
        before = np.repeat(np.arange(len(centroids)), expired)
        x = self.vectors[popped].astype(np.int64)
        cluster, gap = scan(x, centroids)
        gap += drift[cluster]
        counted = np.column_stack([x, np.ones(len(x), np.int64)])
        for c, n in enumerate(expired):
            own = np.flatnonzero(cluster == c)
            own = own[np.argsort(gap[own], kind="stable")]
            left = self.gaps[c][n:]
            at = np.searchsorted(left, gap[own])
            self.gaps[c] = np.insert(left, at, gap[own])
            self.members[c] = np.insert(self.members[c][n:], at, popped[own])
            self.sums[c] += counted[(cluster == c) & (before != c)].sum(0) - counted[(before == c) & (cluster != c)].sum(0)

    def assigned(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's cluster and squared distance."""
        cluster, distance = np.empty(len(self.vectors), np.int32), np.empty(len(self.vectors), np.int64)
        for c, own in enumerate(self.members):
            cluster[own], distance[own] = c, squared_distances(self.vectors[own].astype(np.int64), centroids[c : c + 1])[:, 0]
        return cluster, distance

    def dump(self) -> tuple:
        ends = np.cumsum([len(m) for m in self.members]).tolist()
        return self.vectors.tobytes(), np.concatenate(self.members).tobytes(), np.concatenate(self.gaps).tobytes(), ends, self.sums.ravel().tolist()

    @classmethod
    def load(cls, n: int, vectors: pa.Scalar, members: pa.Scalar, gaps: pa.Scalar, ends: pa.Scalar, sums: pa.Scalar) -> Block:
        data, ends = vectors.as_buffer(), ends.as_py()
        sums = np.array(sums.as_py()).reshape(len(ends), -1)
        size = sums.shape[1] - 1
        packed = np.frombuffer(data, f"i{data.size // (n * size)}").reshape(n, size)
        split = lambda values, kind: np.split(np.frombuffer(values.as_buffer(), kind), ends[:-1])
        return cls(packed, split(members, np.int32), split(gaps, float), sums)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 of vectors (vec_id, embedding).

    Components count as floor(scale * component). Vectors of another length, without a value, or with
    a null, NaN or infinite component are left out. The first centroids are the vectors whose ids have
    the smallest hashes; fewer vectors than clusters make fewer clusters. After each assignment every
    centroid moves to the floor of its vectors' mean, and one that has none stays. Repeated rows count
    each time, rows without an id take part, other columns are ignored, and an empty table gives none.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", "embedding")
    first = kept.orderBy(hashed(seed).asc_nulls_last(), "embedding").limit(clusters).collect()
    centroids = whole_numbers(np.array([r["embedding"] for r in first]).reshape(-1, dimensions), scale)
    if not first:
        centroids = np.zeros((1, dimensions), np.int64)

    drift = np.zeros(len(centroids))
    blocks = packed_blocks(kept, centroids, scale)
    for _ in range(rounds):
        blocks = stored(blocks)
        moved = mean_centroids(blocks, centroids)
        steps = np.sqrt(((moved - centroids).astype(float) ** 2).sum(1)) * (1 + SLACK)
        # a gap shrinks by its own centroid's step and at most the longest of the others'
        drift = drift + steps + [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        centroids = moved
        blocks = moved_blocks(blocks, centroids, drift)
    return with_inertia(reliable(unpacked_blocks(blocks, centroids)), centroids)


def hashed(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)


STATE = "vectors binary, members binary, gaps binary, ends array<int>, sums array<long>"


def packed_blocks(vectors: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    """Blocks of vectors in the narrowest whole numbers that hold them, assigned to their first centroids."""
    schema = f"ids array<{vectors.schema['vec_id'].dataType.simpleString()}>, {STATE}"
    arrow = arrow_schema(vectors.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []

        def block() -> pa.RecordBatch:
            x = np.concatenate(parts)
            kind = next(t for t in (np.int8, np.int16, np.int32) if max(x.max(), -x.min()) <= np.iinfo(t).max)
            made = Block.new(x.astype(kind), len(centroids))
            made.move(centroids, np.zeros(len(centroids)))
            return record((pa.concat_arrays(ids).to_pylist(), *made.dump()), arrow)

        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            ids.append(batch.column(0))
            parts.append(whole_numbers(flat.reshape(batch.num_rows, -1), scale))
            if sum(map(len, parts)) >= BLOCK:
                yield block()
                ids, parts = [], []
        if sum(map(len, parts)):
            yield block()

    return vectors.mapInArrow(run, schema)


def record(row: tuple, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types, strict=True)], schema=schema)


def map_blocks(blocks: DataFrame, use: Callable[[pa.Array, Block], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, *state = (c[i] for c in batch.columns)
                yield use(ids.values, Block.load(len(ids), *state))

    return blocks.mapInArrow(run, schema)


def moved_blocks(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    schema = blocks.schema.simpleString()[7:-1]
    arrow = arrow_schema(blocks.sparkSession, schema)

    def move(ids: pa.Array, block: Block) -> pa.RecordBatch:
        block.move(centroids, drift)
        return record((ids.to_pylist(), *block.dump()), arrow)

    return map_blocks(blocks, move, schema)


def unpacked_blocks(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance of every vector."""
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def unpack(ids: pa.Array, block: Block) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, block.assigned(centroids))], names=["vec_id", "cluster", "distance"])

    return map_blocks(blocks, unpack, f"vec_id {kind}, cluster int, distance long")


def mean_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; centroids without vectors stay."""
    entries = blocks.select(F.posexplode("sums").alias("at", "value")).groupBy("at")
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for r in entries.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect():  # a row per component of each centroid
        sums.flat[r["at"]] = int(r["total"])
    return np.array([s[:-1] // s[-1] if s[-1] else c for s, c in zip(sums, centroids, strict=True)], np.int64)


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The assigned vectors with their cluster's summed distances, everything's, and their centroid's hash."""
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total"))
    found = {r["cluster"]: int(r["total"]) for r in sums.collect()}
    held = lambda total: min(total, 2**63 - 1)
    rows = [
        (c, held(total), held(sum(found.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for c, total in found.items()
    ]
    clusters = assigned.sparkSession.createDataFrame(rows, "of int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), F.col("cluster") == F.col("of")).drop("of")  # a row per cluster
