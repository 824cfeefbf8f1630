"""Deterministic k-means clustering, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.sources.storage import materialize_with_metrics

Centre = tuple[float, ...]

# Centres are fitted to the cells of a grid with this many steps per standard deviation.
_GRID_STEPS = 64
_CELLS_PER_TASK = 50_000


def k_means(df: DataFrame, features: Sequence[Column], k: int, seed: int) -> DataFrame:
    """Assign each row a zero-based `cluster` by Euclidean distance on standardised features.

    Identical points share a cluster, and all k clusters are used given at least k distinct points.
    Intended for low-dimensional data: points are binned into a fine grid, so the cost of an
    iteration does not depend on the row count.
    """
    points = _standardise(df, features)
    centres = _reseed_empty_clusters(points, _fit_centres(points, k, seed), k)
    cluster_id = _nearest_centre(centres)["cluster"] if centres else F.lit(0)
    return points.withColumn("cluster", cluster_id).drop("point")


def _standardise(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add a `point` array of feature z-scores. Constant features become 0."""
    stats = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()

    def round_stat(value: float) -> float:
        """Round to 9 significant digits to remove noise that depends on summation order."""
        return float(f"{value:.9g}")

    z_scores = (
        (feature - round_stat(mean)) / round_stat(stddev) if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    )
    return df.withColumn("point", F.array(*z_scores))


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[Centre]:
    grid_cell = F.expr(
        f"transform(point, x -> rint(x * {_GRID_STEPS}) / {_GRID_STEPS}) AS cell"
    )
    cells, metrics = materialize_with_metrics(
        points.groupBy(grid_cell).count(), cells="count(*)"
    )
    if metrics["cells"] <= k:
        return [tuple(row.cell) for row in cells.take(k)]
    # MLlib seeds its sampling per partition, so partitioning and row order must be deterministic.
    partitioned_df = cells.repartition(metrics["cells"] // _CELLS_PER_TASK + 1, "cell")
    train_df = partitioned_df.sortWithinPartitions("cell").withColumn(
        "features", array_to_vector("cell")
    )
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=0.01).fit(
        train_df
    )
    return [tuple(centre.tolist()) for centre in model.clusterCenters()]


def _nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return a struct with the squared `distance` and `cluster` of the centre nearest to `point`."""

    def build_distance_sql(cluster_id: int, centre: Centre) -> str:
        terms = " + ".join(f"pow(point[{i}] - {x!r}D, 2)" for i, x in enumerate(centre))
        return f"struct({terms} AS distance, {cluster_id} AS cluster)"

    candidates = ", ".join(build_distance_sql(*entry) for entry in enumerate(centres))
    return F.expr(f"array_min(array({candidates}))")


def _reseed_empty_clusters(
    points: DataFrame, centres: Sequence[Centre], k: int
) -> list[Centre]:
    """Drop empty clusters and reseed from the points farthest from their centres, up to k clusters."""
    while centres:
        centres = sorted(centres)
        clusters = (
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.cluster")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        centres = sorted(centres[row.cluster] for row in clusters)
        max_distance, farthest_point = max(row.farthest for row in clusters)
        if len(centres) == k or max_distance == 0:
            break
        centres.append(tuple(farthest_point))
    return list(centres)
