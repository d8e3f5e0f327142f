"""Exact integer k-means on bit planes.

Vectors are rounded down to integers and kept as bit planes: plane ``b`` holds
bit ``b`` of every component, 64 components to one uint64. The dot product of
two vectors is then a sum over pairs of planes of the number of bits that both
have, weighted by the planes' place values, so all distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortwright.session import written_table

#: Vectors compared at once.
CHUNK = 8192
#: Bits of a component, sign included, for which squared distances of 1,000 components fit 64 bits.
MOST_BITS = 26


def place_values(planes: int) -> np.ndarray:
    """What a set bit of each plane adds; the last plane holds the sign (two's complement)."""
    values = 1 << np.arange(planes, dtype=np.int64)
    values[-1] = -values[-1]
    return values


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Integers (vectors, components) as uint64 (vectors, planes, components / 64)."""
    padded = np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % 64)))
    bits = (padded[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum over all vectors of each component."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=2, bitorder="little")
    return place_values(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot products (vectors, others) by counting common bits."""
    values = place_values(planes.shape[1])
    out = np.zeros((len(planes), len(others)), np.int64)
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            both = np.bitwise_count(planes[:, None, i] & others[None, :, j])
            out += a * b * both.sum(axis=2, dtype=np.int64)
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equals the first) and its squared distance."""
    others = to_planes(centroids, planes.shape[1])
    values = place_values(planes.shape[1])
    number, distance = np.empty(len(planes), np.int64), np.empty(len(planes), np.int64)
    for at in range(0, len(planes), CHUNK):
        part = planes[at : at + CHUNK]
        length = np.zeros(len(part), np.int64)
        for i, a in enumerate(values):  # pairs of planes are counted once: (i, j) and (j, i) agree
            for j in range(i, len(values)):
                both = np.bitwise_count(part[:, i] & part[:, j]).sum(axis=1, dtype=np.int64)
                length += a * values[j] * (1 + (i != j)) * both
        squared = length[:, None] - 2 * dot_products(part, others) + (centroids**2).sum(axis=1)
        number[at : at + CHUNK] = squared.argmin(axis=1)
        distance[at : at + CHUNK] = squared.min(axis=1)
    return number, distance


def _read(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["planes"].to_pylist()), "<u8").reshape(batch.num_rows, planes, -1)


def _packed(vectors: DataFrame, components: int, scale: int) -> tuple[DataFrame, int]:
    """(id, planes) of the usable vectors of (id, v), and how many planes they take."""
    usable = vectors.where(
        (F.size("v") == components) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    low, high = usable.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    widest = max(abs(float(low or 0)), abs(float(high or 0))) * scale + 1
    if widest >= 1 << (MOST_BITS - 1):
        raise ValueError(f"components times {scale} must stay below {1 << (MOST_BITS - 1)}; the largest is {widest - 1:g}")
    planes = int(widest).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, components)
            words = to_planes(np.floor(values * scale).astype(np.int64), planes)
            yield pa.record_batch({"id": batch["id"], "planes": pa.array([x.tobytes() for x in words], pa.binary())})

    kind = vectors.schema["id"].dataType.simpleString()
    return usable.mapInArrow(pack, f"id {kind}, planes binary"), planes


def _totals(packed: DataFrame, planes: int, centroids: np.ndarray) -> dict[int, tuple[int, int, np.ndarray]]:
    """Of each centroid with vectors: how many, their summed distance and their summed components."""
    components = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(centroids), 2 + components), np.int64)
        for batch in batches:
            words = _read(batch, planes)
            number, distance = nearest(words, centroids)
            for c in np.unique(number):
                own = number == c
                found[c] += np.concatenate(([own.sum(), distance[own].sum()], component_sums(words[own])[:components]))
        used = np.flatnonzero(found[:, 0])
        yield pa.record_batch({"cluster": pa.array(used, pa.int32()), "sums": pa.array(list(found[used]), pa.list_(pa.int64()))})

    parts = packed.select("planes").mapInArrow(run, "cluster int, sums array<bigint>")
    summed = parts.groupBy("cluster").agg(F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(2 + components))).alias("sums"))
    return {r["cluster"]: (r["sums"][0], r["sums"][1], np.array(r["sums"][2:], np.int64)) for r in summed.collect()}


def clustered(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 0, components: int = 64, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """k-means over all vectors that have ``components`` finite components.

    Each component becomes the integer floor(scale * x). The first centroids are
    the ``k`` vectors (all, if fewer) whose ``seed:id`` has the smallest sha256;
    rows without an id come last. In each round every vector goes to the nearest
    centroid (of equals the first), and centroids that have vectors move to the
    floor of their mean. Returns (id, cluster, distance, cluster_inertia,
    inertia, centroid_sha256), one row for each vector that takes part; repeated
    rows count as often as they occur. Distances are squared. Components may be
    as large as 2^25 / scale; beyond that a ValueError says so.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    packed, planes = _packed(rows, components, scale)
    packed = written_table(packed, "bit-planes")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(k).select("planes").collect()
    words = [np.frombuffer(r["planes"], "<u8").reshape(1, planes, -1) for r in first]
    centroids = np.array([component_sums(w)[:components] for w in words], np.int64).reshape(-1, components)

    if len(centroids):
        for _ in range(rounds):
            for c, (count, _, sums) in _totals(packed, planes, centroids).items():
                centroids[c] = sums // count
    totals = _totals(packed, planes, centroids) if len(centroids) else {}
    inertia = sum(t[1] for t in totals.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(_read(batch, planes), centroids)
                yield pa.record_batch({"id": batch["id"], "cluster": pa.array(number, pa.int32()), "distance": pa.array(distance)})

    kind = rows.schema["id"].dataType.simpleString()
    facts = vectors.sparkSession.createDataFrame(
        [(c, int(t[1]), int(inertia), digests[c]) for c, t in totals.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    placed = packed.mapInArrow(place, f"id {kind}, cluster int, distance bigint")
    return placed.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
