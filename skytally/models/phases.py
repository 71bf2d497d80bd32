"""Cluster reports into flight phases using k-means on altitude, speed and vertical rate."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.fields import is_airborne
from skytally.models.plausible import is_plausible
from skytally.workspace import materialize_and_count

METRICS = ("baro_altitude", "velocity", "vertical_rate")
_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in METRICS)
_CELLS_PER_STDDEV = 8


def cluster_flight_phases(
    flights: DataFrame, num_phases: int = 5, seed: int = 0
) -> DataFrame:
    """Return airborne reports with plausible values and their ``phase``, numbered by ascending mean altitude.

    Reports are pre-aggregated into a fine grid and k-means runs on the weighted cells, so the number of
    table scans does not depend on the number of k-means iterations.
    """
    reports = flights.filter(
        reduce(lambda a, b: a & b, map(is_plausible, METRICS), is_airborne())
    )
    metric_stats = reports.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in METRICS)
    ).first()
    scaled_df = reports.withColumns(
        {
            scaled_name: (F.col(name) - (mean or 0.0)) / (stddev or 1.0)
            for scaled_name, name, (mean, stddev) in zip(
                _SCALED_COLUMNS, METRICS, metric_stats
            )
        }
    )
    centroids = _fit_centroids(scaled_df, num_phases, seed)
    while True:
        clusters = _summarize_clusters(scaled_df, centroids)
        farthest_point = max((cluster.farthest for cluster in clusters), default=None)
        if (
            len(clusters) >= num_phases
            or farthest_point is None
            or farthest_point.distance == 0
        ):
            break
        # Very uniform data can leave a cluster empty; reseed it with the report farthest from its centroid.
        centroids = [
            *(centroids[cluster.number] for cluster in clusters),
            list(farthest_point[1:]),
        ]

    ids_by_altitude = F.array(*(F.lit(cluster.number) for cluster in clusters)).cast(
        "array<int>"
    )
    phase = (
        F.array_position(ids_by_altitude, _nearest_centroid(centroids)["number"]) - 1
    ).cast("int")
    return scaled_df.select("fetch_time", "icao24", *METRICS, phase.alias("phase"))


def _fit_centroids(
    scaled_df: DataFrame, num_phases: int, seed: int
) -> list[list[float]]:
    by_cell = scaled_df.groupBy(
        *(F.floor(F.col(name) * _CELLS_PER_STDDEV) for name in _SCALED_COLUMNS)
    )
    cell_means = array_to_vector(F.array(*map(F.avg, _SCALED_COLUMNS))).alias(
        "features"
    )
    cells, num_cells = materialize_and_count(
        by_cell.agg(cell_means, F.count("*").alias("reports"))
    )
    if num_cells < 2:
        return [[0.0] * len(METRICS)]
    model = KMeans(k=num_phases, weightCol="reports", seed=seed, tol=1e-2).fit(cells)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index (``number``)."""

    def build_candidate(index: int, centroid: Sequence[float]) -> Column:
        squared_distance = sum(
            (F.col(name) - value) ** 2 for name, value in zip(_SCALED_COLUMNS, centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(index).alias("number")
        )

    return F.array_min(
        F.array(
            *(
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )


def _summarize_clusters(
    scaled_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> list:
    """Collect the non-empty clusters, each with its farthest report, sorted by ascending mean altitude."""
    assignments = scaled_df.select("*", F.inline(F.array(_nearest_centroid(centroids))))
    farthest_point = F.struct(
        F.max("distance").alias("distance"),
        *(F.max_by(name, "distance") for name in _SCALED_COLUMNS),
    )
    clusters = assignments.groupBy("number").agg(
        F.avg("baro_altitude").alias("altitude"), farthest_point.alias("farthest")
    )
    return sorted(
        clusters.collect(), key=lambda cluster: (cluster.altitude, cluster.number)
    )
