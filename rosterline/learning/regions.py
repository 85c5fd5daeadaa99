"""Cluster locations into geographic regions with k-means, treating latitude and longitude as planar coordinates.

Centroids are initialized with k-means|| (Bahmani, Moseley, Vattani, Kumar and Vassilvitskii, "Scalable k-means++",
2012) and refined with Lloyd's algorithm. Every pass of both phases scans all points. Sampling is hash-based and sums
use decimals, so the result is independent of partitioning and row order.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.casts import to_degrees
from rosterline.operators.latest import get_latest_accounts
from rosterline.session import cached

Point = tuple[float, float]

_SEEDING_PASSES = 5
_SEEDINGS = 8


def account_locations(people: DataFrame) -> DataFrame:
    """Return each account's latest coordinates as numbers, dropping accounts where they are missing or invalid."""
    coordinates = {
        "latitude": to_degrees(F.trim("latitude"), 90),
        "longitude": to_degrees(F.trim("longitude"), 180),
    }
    return get_latest_accounts(people.withColumns(coordinates), *coordinates).dropna()


def fit_centroids(
    points: DataFrame, num_regions: int = 12, tolerance: float = 0.002
) -> list[Point]:
    """Fit ``num_regions`` centroids, or one per distinct point if there are fewer points than regions.

    Converges once moving each centroid to its cluster mean would reduce the sum of squared distances by no more than
    the relative ``tolerance``.
    """
    with cached(
        points.groupBy("latitude", "longitude").agg(F.count("*").alias("weight"))
    ) as weighted_points:
        candidates = _sample_candidates(weighted_points, per_pass=2 * num_regions)
        if len(candidates) <= num_regions:
            return sorted(candidates)
        weight_by_candidate = dict(
            weighted_points.groupBy(_nearest_candidate(candidates).index)
            .sum("weight")
            .collect()
        )
        weights = [
            weight_by_candidate.get(index, 0) for index in range(len(candidates))
        ]
        centroids = _select_seeds(np.array(candidates), np.array(weights), num_regions)
        while True:
            new_centroids, improvement, cost = _lloyd_step(weighted_points, centroids)
            if improvement <= tolerance * cost:
                return sorted(centroids)
            centroids = new_centroids


def assign_regions(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the ``region_id``, ``center_latitude`` and ``center_longitude`` of each point's nearest centroid."""
    assigned = points.withColumn("nearest", _nearest_centroid(centroids))
    return assigned.select(
        *points.columns,
        "nearest.region_id",
        "nearest.center_latitude",
        "nearest.center_longitude",
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    distance_structs = [
        f"struct({_squared_distance(centroid)} AS distance, {region_id} AS region_id,"
        f" {centroid[0]!r}D AS center_latitude, {centroid[1]!r}D AS center_longitude)"
        for region_id, centroid in enumerate(centroids or [(0.0, 0.0)])
    ]
    return F.expr(f"array_min(array({', '.join(distance_structs)}))")


def _squared_distance(centroid: Point) -> str:
    return f"pow(latitude - ({centroid[0]!r}D), 2) + pow(longitude - ({centroid[1]!r}D), 2)"


def _weighted_mean(coordinate: str) -> Column:
    return F.expr(
        f"CAST(sum(CAST(weight * {coordinate} AS DECIMAL(38, 20))) AS DOUBLE) / sum(weight) AS {coordinate}"
    )


def _lloyd_step(
    weighted_points: DataFrame, centroids: list[Point]
) -> tuple[list[Point], float, float]:
    """Run one Lloyd iteration and return the new centroids, a lower bound on the cost reduction, and the previous cost."""
    clusters = (
        weighted_points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.region_id")
        .agg(
            _weighted_mean("latitude"),
            _weighted_mean("longitude"),
            F.expr("sum(weight) AS members"),
            F.expr("sum(weight * nearest.distance) AS cost"),
        )
        .collect()
    )
    new_centroids, improvement = list(centroids), 0.0
    for row in sorted(clusters):
        new_centroids[row.region_id] = (row.latitude, row.longitude)
        improvement += (
            row.members
            * np.square(
                np.subtract(new_centroids[row.region_id], centroids[row.region_id])
            ).sum()
        )
    for empty_cluster_id in set(range(len(centroids))) - {
        row.region_id for row in clusters
    }:
        # Reinitialize an empty cluster at the point farthest from its nearest centroid.
        farthest = weighted_points.orderBy(
            _nearest_centroid(new_centroids)["distance"].desc(), "latitude", "longitude"
        ).first()
        new_centroids[empty_cluster_id], improvement = (
            farthest.latitude,
            farthest.longitude,
        ), float("inf")
    return new_centroids, improvement, sum(sorted(row.cost for row in clusters))


def _sample_candidates(weighted_points: DataFrame, per_pass: int) -> list[Point]:
    """Sample candidate centroids in proportion to weight times squared distance from the nearest earlier candidate.

    Each pass does weighted sampling without replacement: every point gets an exponentially distributed sort key with
    that rate, and the points with the smallest keys are selected.
    """
    candidates: list[Point] = []
    for pass_idx in range(_SEEDING_PASSES):
        rate = F.col("weight") * (
            _nearest_candidate(candidates).distance if candidates else 1
        )
        uniform = F.expr(
            f"(shiftrightunsigned(xxhash64(latitude, longitude, {pass_idx}), 12) + 0.5D) / pow(2, 52)"
        )
        keyed_points = weighted_points.withColumn(
            "time", F.try_divide(-F.log(uniform), rate)
        ).dropna()
        sampled = (
            keyed_points.orderBy("time", "latitude", "longitude")
            .limit(per_pass)
            .collect()
        )
        candidates += [(row.latitude, row.longitude) for row in sampled]
        if len(sampled) < per_pass:
            break
    return candidates


def _nearest_candidate(candidates: list[Point]) -> Column:
    """Return the squared ``distance`` and ``index`` of the nearest point in a potentially long candidate list."""

    def distance_struct(point: Column, index: Column) -> Column:
        distance = (F.col("latitude") - point[0]) ** 2 + (
            F.col("longitude") - point[1]
        ) ** 2
        return F.struct(distance.alias("distance"), index.alias("index"))

    return F.array_min(
        F.transform(
            F.from_json(F.lit(json.dumps(candidates)), "array<array<double>>"),
            distance_struct,
        )
    )


def _select_seeds(
    points: np.ndarray, weights: np.ndarray, num_seeds: int
) -> list[Point]:
    """Select seeds with greedy k-means++: sample a few points by weighted squared distance and keep the best each time."""
    rng = np.random.default_rng(0)
    distances = np.square(points[:, None] - points[None]).sum(axis=2)
    seed_indices = [int(np.argmax(weights))]
    while len(seed_indices) < num_seeds:
        min_distances = distances[seed_indices].min(axis=0)
        candidates = rng.choice(
            len(points),
            _SEEDINGS,
            p=weights * min_distances / (weights @ min_distances),
        )
        seed_indices.append(
            int(
                candidates[
                    np.argmin(
                        np.minimum(min_distances, distances[candidates]) @ weights
                    )
                ]
            )
        )
    return list(map(tuple, points[seed_indices].tolist()))
