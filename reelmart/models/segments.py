"""Cluster movies into audience segments by their latest popularity, rating and votes."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.reports.views import latest_facts
from reelmart.runtime.scratch import materialise_with_metrics

log = logging.getLogger(__name__)

N_SEGMENTS = 6
_FEATURES = {
    "reach": "log1p(popularity)",
    "rating": "double(vote_average)",
    "votes": "log1p(vote_count)",
}


@dataclass(frozen=True)
class Segment:
    """A segment's movie count and its centroid, as z-scores of reach, rating and votes."""

    size: int
    centre: tuple[float, ...]


@dataclass(frozen=True)
class Segmentation:
    """Segments keyed by id, and one row per movie: movie_id, snapshot_date, segment and distance to its centroid."""

    segments: dict[int, Segment]
    movies: DataFrame


def segment_movies(facts: DataFrame, n_segments: int = N_SEGMENTS) -> Segmentation:
    """Cluster the movies whose latest fact has all measures and at least one vote. Segment ids increase with reach."""
    points = _standardised_points(facts)
    distances = F.array(*map(_distance_to_centroid, _fit_centroids(points, n_segments)))
    assigned = points.withColumn(
        "segment", F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    segment_stats = (
        assigned.groupBy("segment").agg(F.count("*"), *map(F.avg, _FEATURES)).collect()
    )
    segments = {
        segment_id: Segment(size, tuple(centre))
        for segment_id, size, *centre in sorted(segment_stats)
    }
    distance = F.lit(None).cast("double")
    for segment_id, segment in segments.items():
        log.info(
            "segment %d: %d movies around %s",
            segment_id,
            segment.size,
            dict(zip(_FEATURES, segment.centre)),
        )
        distance = F.when(
            F.col("segment") == segment_id, _distance_to_centroid(segment.centre)
        ).otherwise(distance)
    return Segmentation(
        segments,
        assigned.select(
            "movie_id", "snapshot_date", "segment", distance.alias("distance")
        ),
    )


def _standardised_points(facts: DataFrame) -> DataFrame:
    valid_facts = latest_facts(facts).where(
        "popularity >= 0 AND vote_average IS NOT NULL AND vote_count > 0"
    )
    points, moments = materialise_with_metrics(
        valid_facts.selectExpr(
            "movie_id",
            "snapshot_date",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        ),
        **{f"mean_{name}": F.avg(name) for name in _FEATURES},
        **{
            f"deviation_{name}": F.expr(
                f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
            )
            for name in _FEATURES
        },
    )

    def standardise_feature(name: str) -> Column:
        stddev = moments[f"deviation_{name}"]
        return (
            (F.col(name) - moments[f"mean_{name}"]) / stddev if stddev else F.lit(0.0)
        )

    return points.withColumns({name: standardise_feature(name) for name in _FEATURES})


def _fit_centroids(points: DataFrame, n_segments: int) -> list[tuple[float, ...]]:
    """Fit k-means on the distinct points, weighted by movie count, and return the sorted centroids."""
    distinct_points, metrics = materialise_with_metrics(
        points.groupBy(*_FEATURES).count(), n_points=F.count("*")
    )
    if metrics["n_points"] < 2:
        return [(0.0,) * len(_FEATURES)]
    k_means = KMeans(k=n_segments, weightCol="count", maxIter=30, tol=0.01, seed=1)
    model = k_means.fit(
        distinct_points.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    )
    return sorted(tuple(centre.tolist()) for centre in model.clusterCenters())


def _distance_to_centroid(centre: tuple[float, ...]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({name} - {value!r}d, 2)' for name, value in zip(_FEATURES, centre))})"
    )
