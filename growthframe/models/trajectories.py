"""Normalised weekly trajectories (shapes) per entity, and k-means clustering of those shapes."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.operators.calendar import Calendar
from growthframe.operators.rollup import drop_null_keys
from growthframe.operators.series import DAYS_PER_WEEK
from growthframe.runtime import materialize

Centres = dict[int, list[float]]


def weekly_shapes(
    panel: DataFrame, keys: Sequence[str], n_weeks: int = 12
) -> DataFrame:
    """Compute each entity's ``shape``: recent weekly increases, oldest first, clipped at 0 and normalised to sum to 1.

    Entities need data on every week boundary and at least one positive increase. Only the boundary days are read.
    """
    calendar = Calendar.of(panel)
    day = F.col("day")
    count = F.zeroifnull("confirmed")
    boundaries = {
        f"border_{week}": calendar.back(week * DAYS_PER_WEEK)
        for week in range(n_weeks, -1, -1)
    }
    boundary_totals = [
        F.sum(F.when(day == boundary, count)).alias(name)
        for name, boundary in boundaries.items()
    ]
    increases = {
        f"until_{end}": F.greatest(F.col(end) - F.col(start), F.lit(0))
        for start, end in pairwise(boundaries)
    }
    return (
        drop_null_keys(panel.filter(day.isin(*boundaries.values())), keys)
        .groupBy(*keys)
        .agg(*boundary_totals)
        .dropna(subset=list(boundaries))
        .withColumns(increases)
        .withColumn("overall", sum(map(F.col, increases)))
        .filter(F.col("overall") > 0)
        .select(
            *keys,
            F.array(*(F.try_divide(name, "overall") for name in increases)).alias(
                "shape"
            ),
        )
    )


def _euclidean_distance(centre: Sequence[float]) -> Column:
    squared_diffs = (
        f"pow(shape[{index}] - {value!r}D, 2)" for index, value in enumerate(centre)
    )
    return F.sqrt(F.expr(" + ".join(squared_diffs)))


def _assign_clusters(shapes: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest ``cluster`` and the ``distance`` to its centre."""
    candidates = (
        F.struct(
            _euclidean_distance(centre).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centre in centres.items()
    )
    return shapes.select("*", F.inline(F.array(F.array_min(F.array(*candidates)))))


def _compute_centres(assignments: DataFrame, n_dims: int) -> Centres:
    means = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("shape")[index]) for index in range(n_dims)))
    )
    return dict(means.collect())


def cluster_shapes(shapes: DataFrame, n_clusters: int = 6, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster`` and the ``distance`` to its mean shape. Empty clusters are reseeded where possible."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        return shapes.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    model = KMeans(k=n_clusters, seed=seed, tol=2e-3).fit(
        shapes.select(array_to_vector("shape").alias("features"))
    )
    centres = {
        cluster: centre.tolist()
        for cluster, centre in enumerate(model.clusterCenters())
    }
    while True:
        assignments = _assign_clusters(shapes, centres)
        means = _compute_centres(assignments, len(centres[0]))
        empty_clusters = set(range(n_clusters)) - set(means)
        # Reseed an empty cluster at the shape farthest from its centre, so the next iteration assigns that shape to it.
        outlier = (
            assignments.select(F.max(F.struct("distance", "shape"))).first()[0]
            if empty_clusters
            else None
        )
        if outlier is None or outlier.distance == 0:
            break
        centres[min(empty_clusters)] = outlier.shape
    distance = F.coalesce(
        *(
            F.when(F.col("cluster") == cluster, _euclidean_distance(mean))
            for cluster, mean in means.items()
        )
    )
    return assignments.select(*shapes.columns, "cluster", distance.alias("distance"))
