"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in a logarithmic number of iterations, even on long chains, and never exceeds the input
edge count. A node's neighbours are only ever aggregated to their minimum, so the edges of a
high-degree node are never collected in one task. Before each iteration, every task contracts a
bounded partition of the edges locally, which eliminates most iterations.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voltledger.functions.columns import aliased_exprs
from voltledger.operators.joins import join_lookup
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

EDGES_PER_TASK = 1_000_000

register_pickle_by_value(__name__)


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    ).filter("node != root")
    while True:
        edges_df = materialize(edges_df.distinct(), "edges")
        num_tasks = math.ceil(edges_df.count() / edges_per_task)
        partitioned_df = (
            edges_df.repartitionByRange(num_tasks, "root", "node")
            if num_tasks > 1
            else edges_df.coalesce(1)
        )
        stars_df = materialize(
            partitioned_df.mapInArrow(_contract_to_stars, edges_df.schema), "components"
        )
        if num_tasks <= 1 or _is_star_forest(stars_df):
            return stars_df
        edges_df = _small_star(_large_star(stars_df))


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)``, within one task."""
    parents = np.arange(num_nodes)
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = edges_df.groupBy(*aliased_exprs(root="node")).agg(
        *aliased_exprs(smallest="min(root)")
    )
    return join_lookup(
        edges_df, min_neighbours_df, ["root"], "node", "left", lanes=2
    ).selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("node").agg(
        *aliased_exprs(smallest="min(root)")
    )
    return join_lookup(
        edges_df, min_neighbours_df, ["node"], "root", lanes=2
    ).selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *aliased_exprs(unsettled="bool_or(points) AND count(*) > 1")
    )
    return nodes_df.filter("unsettled").isEmpty()


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract one partition's edges into stars, acting as a map-side combiner."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    endpoint_indices = (
        pc.index_in(column, nodes).to_numpy() for column in edges.columns
    )
    roots = find_local_roots(len(nodes), *endpoint_indices)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=edges.schema
    )
