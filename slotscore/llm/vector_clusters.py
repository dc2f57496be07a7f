"""Exact k-means over integer vectors, with a rotated filter before each
exact distance.

Every vector is turned into integers once and stored beside two short facts
about it: its coordinates along the leading principal axes, and the length of
the rest.  For a vector x and a centroid c the squared distance is at least

    |lead(x) - lead(c)|^2 + (rest(x) - rest(c))^2

so a round computes this bound for all centroids, the exact distance to the
most promising one, and exact distances to others only where the bound lies
below it.  Assignments and centroids use integers alone: results do not depend
on how rows are dealt out, and no rounding of the rotation can change them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscore.llm.storage import stored

LEADING_AXES = 8
# Larger components could make a squared distance leave 64 bits.
LARGEST = 1 << 27
# Share of the squared lengths by which the rotated bound may err through rounding.
SLACK = 1e-9


@dataclass(frozen=True)
class Rotation:
    """Principal axes as columns, the leading ones first, and the mean."""

    mean: np.ndarray
    axes: np.ndarray

    def parts(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector, and the length of the rest."""
        turned = (vectors - self.mean) @ self.axes
        return turned[:, :LEADING_AXES], np.sqrt(np.square(turned[:, LEADING_AXES:]).sum(1))


def _integers(vectors: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and their components as integers."""
    fitting = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(fitting)).flatten().cast(pa.float64())
    values = values.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(1)
    whole = np.floor(scale * values[finite])
    if whole.size and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a scaled vector component exceeds {LARGEST}")
    return fitting[finite], whole.astype(np.int32)


def _kept(dimensions: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = _integers(batch.column("vector"), dimensions, scale)
            packed = pa.array([v.tobytes() for v in values], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(places)), packed], ["vec_id", "components"])

    return run


def _unpacked(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("components").to_pylist()), np.int32).reshape(-1, dimensions)


def _moments(dimensions: int):
    """One task's sums of components and of products of components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            values = np.hstack([_unpacked(batch, dimensions), np.ones((batch.num_rows, 1))])
            total += values.T @ values
        if total[-1, -1]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    return run


def _rotation(kept: DataFrame, dimensions: int) -> Rotation:
    """Principal axes of all vectors.  The driver gets one small matrix."""
    sums = kept.select("components").mapInArrow(_moments(dimensions), "place long, total double")
    rows = sums.groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros((dimensions + 1) ** 2)
    for place, value in rows:
        total[place] = value
    total = total.reshape(dimensions + 1, -1)
    count = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / count
    _, axes = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))
    return Rotation(mean, np.ascontiguousarray(axes[:, ::-1]))


def _rotated(rotation: Rotation, dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.parts(_unpacked(batch, dimensions))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "components")), pa.array([v.tobytes() for v in lead], pa.binary()), pa.array(rest)],
                ["vec_id", "components", "lead", "rest"],
            )

    return run


def nearest(
    values: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector and the squared distance;
    the smaller number in a tie."""

    def exact(rows, centroid) -> np.ndarray:
        return np.square(values[rows].astype(np.int64) - centroid).sum(1)

    centre_lead, centre_rest = rotation.parts(centroids)
    bound = np.square(lead[:, None, :] - centre_lead).sum(2) + np.square(rest[:, None] - centre_rest)
    length = np.square(lead).sum(1) + np.square(rest)
    centre_length = np.square(centre_lead).sum(1) + np.square(centre_rest)
    bound -= SLACK * (length[:, None] + centre_length + 1)
    best = bound.argmin(1)
    distance = exact(slice(None), centroids[best])
    guess = best.copy()
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bound[:, number] <= distance) & (guess != number))
        found = exact(open_rows, centroid)
        better = (found < distance[open_rows]) | ((found == distance[open_rows]) & (number < best[open_rows]))
        best[open_rows[better]], distance[open_rows[better]] = number, found[better]
    return best, distance


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = _unpacked(batch, centroids.shape[1])
    lead = np.frombuffer(b"".join(batch.column("lead").to_pylist())).reshape(len(values), -1)
    return values, *nearest(values, lead, batch.column("rest").to_numpy(), centroids, rotation)


def _cluster_sums(centroids: np.ndarray, rotation: Rotation):
    """One task's component sums per cluster; the last place counts vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = centroids.shape[1] + 1
        sums = np.zeros((len(centroids), size), np.int64)
        for batch in batches:
            if batch.num_rows:
                values, best, _ = _assigned(batch, centroids, rotation)
                for number in range(len(centroids)):
                    own = values[best == number]
                    sums[number, :-1] += own.sum(0, dtype=np.int64)
                    sums[number, -1] += len(own)
        cluster, place = np.divmod(np.arange(sums.size), size)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel())], ["cluster", "place", "total"])

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one
    without vectors stays."""
    sums = vectors.mapInArrow(_cluster_sums(centroids, rotation), "cluster long, place long, total long")
    totals = {(c, p): t for c, p, t in sums.groupBy("cluster", "place").agg(F.sum("total")).collect()}
    dimensions = centroids.shape[1]
    return np.array(
        [
            [totals[c, p] // totals[c, dimensions] for p in range(dimensions)] if totals.get((c, dimensions)) else old.tolist()
            for c, old in enumerate(centroids)
        ],
        np.int64,
    )


def _labels(centroids: np.ndarray, rotation: Rotation):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, best, distance = _assigned(batch, centroids, rotation)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: str = "3"
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster the rows of ``vectors`` (vec_id, vector) by k-means.

    Vectors with exactly ``dimensions`` components, none null or non-finite,
    take part; others are left out.  A component x counts as the integer
    floor(scale * x); one beyond 2^27 is an error.  The first centroids are the
    vectors with the least SHA-256 of ``<seed>:<vec_id>`` (a null id counts as
    empty text, rows that repeat an id are ordered by their components); fewer
    vectors than ``clusters`` give as many centroids.  Rows with a null or
    repeated id are clustered like all others.

    Returns (vec_id, cluster, distance) with the squared distance to the
    cluster's centroid, and the final centroids.  Without usable vectors both
    are empty.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    kept = stored(rows.mapInArrow(_kept(dimensions, scale), "vec_id long, components binary"), "whole-vectors")
    label = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = kept.select(F.sha2(label.cast("binary"), 256).alias("_order"), "components").orderBy("_order", "components").limit(clusters)
    centroids = np.array([np.frombuffer(r["components"], np.int32) for r in first.collect()], np.int64).reshape(-1, dimensions)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return kept.sparkSession.createDataFrame([], schema), []
    rotation = _rotation(kept, dimensions)
    turned = stored(
        kept.mapInArrow(_rotated(rotation, dimensions), "vec_id long, components binary, lead binary, rest double"), "rotated-vectors"
    )
    for _ in range(rounds):
        centroids = _moved(turned.drop("vec_id"), centroids, rotation)
    return stored(turned.mapInArrow(_labels(centroids, rotation), schema), "clustered-vectors"), centroids.tolist()


def with_inertia(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add each cluster's and the whole table's summed distance, and a SHA-256
    of the cluster's centroid (its components joined by commas)."""
    spark = clustered.sparkSession
    sums = dict(clustered.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = [(c, sums[c], sum(sums.values()), digests[c]) for c in sums]
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
