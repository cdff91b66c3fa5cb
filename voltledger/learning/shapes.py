"""Cluster sites by daily load shape with k-means.

MLlib seeds k-means per partition, so its clusters depend on input partitioning. Here k-means++
samples initial centroids from all sites by hashing their names. Several runs share each Spark
aggregation, Lloyd's algorithm iterates to convergence, and the run with the lowest inertia is chosen.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, lit

from voltledger.errors import VoltledgerError
from voltledger.functions.columns import aliased_exprs
from voltledger.sources.scratch import materialize

HOURS = range(24)
NUM_INITIALIZATIONS = 6
# Lloyd's algorithm always converges in theory; hitting this limit means rounding error prevents it.
MAX_PASSES = 1000

_SHAPE_TOLERANCE = 1e-8


def site_load_shapes(
    local_load: DataFrame, num_clusters: int = 4, tries: int = NUM_INITIALIZATIONS
) -> DataFrame:
    """Return each site's share of energy per local hour, cluster and distance to the centroid.

    Clusters are numbered in order of their load-weighted mean hour.
    """
    shapes = materialize(_compute_load_shapes(local_load), "shapes")
    converged_runs = _run_kmeans(shapes, _init_centroids(shapes, num_clusters, tries))
    best_centroids = min(converged_runs, default=(0, 0, np.zeros((1, len(HOURS)))))[-1]
    return _assign_clusters(
        shapes, {0: best_centroids[np.argsort(best_centroids @ np.array(HOURS))]}
    ).drop("try_no")


def _compute_load_shapes(local_load: DataFrame) -> DataFrame:
    hourly = local_load.groupBy("site", *aliased_exprs(hour="slot DIV 4")).agg(
        *aliased_exprs(kwh="sum(energy_kwh)")
    )
    shares = ", ".join(f"sum(if(hour = {hour}, kwh, 0)) / sum(kwh)" for hour in HOURS)
    return hourly.groupBy("site").agg(*aliased_exprs(shape=f"array({shares})"))


def _assign_clusters(shapes: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Assign each site to its nearest centroid per run, or null if the run has no centroids yet."""
    runs_json = json.dumps(
        [
            {"try_no": run_id, "centres": centroids.tolist()}
            for run_id, centroids in centres.items()
        ]
    )
    runs = from_json(
        lit(runs_json), "ARRAY<STRUCT<try_no: INT, centres: ARRAY<ARRAY<DOUBLE>>>>"
    )
    squared_diffs = (
        "zip_with(shape, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    squared_distance = (
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
    )
    return (
        shapes.select("*", inline(runs))
        .select(
            "*",
            *aliased_exprs(
                distances=f"transform(centres, centre -> {squared_distance})"
            ),
        )
        .selectExpr(
            "try_no",
            "site",
            "shape",
            "array_position(distances, array_min(distances)) - 1 AS shape_group",
            "sqrt(array_min(distances)) AS distance",
        )
    )


def _init_centroids(
    shapes: DataFrame, num_clusters: int, tries: int
) -> dict[int, np.ndarray]:
    """Sample k-means++ centroids, weighted by squared distance to the nearest one already chosen.

    Weighted sampling picks the site with the smallest exponential variate, using its weight as the
    rate. Fewer centroids are returned if there are fewer distinct shapes than clusters.
    """
    uniform = f"(pmod(xxhash64(site, try_no, {{}}), {2**52}) + 1) / {2**52}"
    centroids_by_run = dict.fromkeys(range(tries), np.zeros((0, len(HOURS))))
    for cluster in range(num_clusters):
        sampling_key = (
            f"-ln({uniform.format(cluster)}) / coalesce(distance * distance, 1)"
        )
        candidates = _assign_clusters(shapes, centroids_by_run).filter(
            f"distance IS NULL OR distance > {_SHAPE_TOLERANCE}"
        )
        for run_id, shape in (
            candidates.groupBy("try_no")
            .agg(expr(f"min_by(shape, {sampling_key})"))
            .collect()
        ):
            centroids_by_run[run_id] = np.vstack([centroids_by_run[run_id], shape])
    return {
        run_id: centroids
        for run_id, centroids in centroids_by_run.items()
        if len(centroids)
    }


def _run_kmeans(shapes: DataFrame, centres: dict[int, np.ndarray]) -> list[tuple]:
    """Run Lloyd's algorithm and return the inertia, id and final centroids of each run.

    An empty cluster is reinitialised at the shape farthest from its centroid in that run.
    """
    agg_exprs = aliased_exprs(
        mean=f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)})",
        squares="sum(distance * distance)",
        farthest="max(struct(distance, shape))",
    )
    converged_runs = []
    for _ in range(MAX_PASSES):
        if not centres:
            return converged_runs
        cluster_stats = (
            _assign_clusters(shapes, centres)
            .groupBy("try_no", "shape_group")
            .agg(*agg_exprs)
            .collect()
        )
        previous, centres = centres, {}
        for run_id, old_centroids in previous.items():
            clusters = {
                row.shape_group: row for row in cluster_stats if row.try_no == run_id
            }
            outlier = max(row.farthest for row in clusters.values()).shape
            new_centroids = np.array(
                [
                    clusters[i].mean if i in clusters else outlier
                    for i in range(len(old_centroids))
                ]
            )
            if np.allclose(old_centroids, new_centroids, rtol=0, atol=_SHAPE_TOLERANCE):
                converged_runs.append(
                    (
                        round(sum(row.squares for row in clusters.values()), 9),
                        run_id,
                        new_centroids,
                    )
                )
            else:
                centres[run_id] = new_centroids
    raise VoltledgerError(
        f"the groups of load shapes have not settled after {MAX_PASSES} passes"
    )
