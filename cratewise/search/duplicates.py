"""Exact connected components of the graph that links points within a cosine distance threshold."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cratewise.operators.components import connected_components
from cratewise.operators.relational import prepare_for_skew_join, union_all
from cratewise.search import cells
from cratewise.search.cells import ChildCells, pairwise_distances
from cratewise.search.points import to_unit_vectors
from cratewise.search.tiles import TILE_ROWS, compare_in_tiles
from cratewise.sources.scratch import materialize

_EDGES_DDL = "id bigint, root bigint"
_ROWS_PER_BATCH = 256
_CELLS_PER_TILE = 4
_DISTANCE_EPSILON = 1e-7


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the endpoints of each edge in place, leaving every node pointing at its component's lowest node."""
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents[:] = grandparents


def _build_spanning_edges(
    left: pa.Table, right: pa.Table, max_distance: float
) -> pa.Table:
    """Return at most one edge per point, preserving the connectivity of all pairs within `max_distance`."""
    ids, nodes = np.unique(
        np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()]),
        return_inverse=True,
    )
    left_vectors = to_unit_vectors(left)
    right_vectors = to_unit_vectors(right)
    parents = np.arange(len(ids))
    for start in range(0, len(left), _ROWS_PER_BATCH):
        similarities = left_vectors[start : start + _ROWS_PER_BATCH] @ right_vectors.T
        left_idx, right_idx = np.nonzero(1 - similarities <= max_distance)
        _union_components(
            parents, nodes[start + left_idx], nodes[len(left) + right_idx]
        )
    has_parent = parents != np.arange(len(ids))
    return pa.table({"id": ids[has_parent], "root": ids[parents[has_parent]]})


def assign_overlapping_cells(
    points: DataFrame,
    search_radius: float,
    cell_rows: int,
    fan_out: int = cells.FAN_OUT,
) -> DataFrame:
    """Assign materialized points to cells so that, of any two within `search_radius`, one is in the other's home cell.

    If two neighbours in a cell go to different children, one of them lies within half the search radius of the
    separating hyperplane, so home points probe the children whose hyperplane is that close. A point that only
    probes the cell cannot rely on its neighbour probing back, so it uses the full search radius. Assignments
    farther from the centroid than the cell's radius plus the search radius are pruned.
    """

    def probe_near_boundaries(
        gaps: np.ndarray, children: ChildCells, at_home: np.ndarray
    ) -> np.ndarray:
        centroid_distances = pairwise_distances(
            children.centres[gaps.argmin(axis=1)], children.centres
        )
        return (
            gaps
            <= np.where(at_home, search_radius / 2, search_radius)[:, None]
            * centroid_distances
            + _DISTANCE_EPSILON
        )

    assignments = cells.assign_to_root(points)
    for _ in range(cells.MAX_LEVELS):
        # Closer centroids would only split a dense cluster into cells that all probe each other.
        if (
            split := cells.split_oversized_cells(
                assignments, cell_rows, fan_out, least_distance=search_radius / 2
            )
        ) is None:
            break
        assignments = cells.assign_to_child_cells(
            assignments, split, probe_near_boundaries
        )
        cell_radii = materialize(
            assignments.filter("at_home")
            .groupBy("cell")
            .agg(F.max("offset").alias("radius")),
            "radii",
        )
        is_in_range = col("offset") <= col("radius") + search_radius + _DISTANCE_EPSILON
        assignments = (
            assignments.join(cell_radii, "cell").filter(is_in_range).drop("radius")
        )
    return assignments


def _link_to_min_id(points: DataFrame, *group_columns: str) -> DataFrame:
    """Return an edge from each point to the minimum id in its group."""
    min_ids = points.groupBy(*group_columns).agg(F.min("id").alias("root"))
    return points.join(prepare_for_skew_join(min_ids), list(group_columns)).select(
        "id", "root"
    )


def _link_large_scopes(
    points: DataFrame, scope_column: str, max_distance: float, tile_rows: int
) -> DataFrame:
    """Find connected components by comparing points within cells, splitting large cells into tiles.

    Two kinds of dense group are linked without pairwise comparison: exact duplicates, and points so close
    to the same centroid that they must all be within `max_distance` of each other.
    """

    def build_tile_edges(probe_points: pa.Table, home_points: pa.Table) -> pa.Table:
        return _build_spanning_edges(probe_points, home_points, max_distance)

    search_radius = math.sqrt(2 * max_distance)
    deduplicated = points.groupBy(scope_column, "fingerprint").agg(
        F.min("id").alias("id"), F.min("vector").alias("vector")
    )
    assignments = assign_overlapping_cells(
        materialize(deduplicated, "originals"),
        search_radius,
        math.ceil(tile_rows / _CELLS_PER_TILE),
    )
    is_near_centroid = col("at_home") & (
        col("offset") < search_radius / 2 - _DISTANCE_EPSILON
    )
    edge_dfs = [
        _link_to_min_id(points, scope_column, "fingerprint"),
        _link_to_min_id(assignments.filter(is_near_centroid), scope_column, "cell"),
        compare_in_tiles(
            assignments.filter(~is_near_centroid),
            assignments.filter("at_home"),
            [scope_column, "cell"],
            build_tile_edges,
            _EDGES_DDL,
            tile_rows,
        ),
    ]
    return connected_components(union_all(edge_dfs)).toDF("id", "root")


def find_connected_components(
    points: DataFrame,
    scope_column: str,
    max_distance: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `id` and `root` (its component's minimum id) of each point that is not itself a root.

    `points` should be materialized. Only points with the same `scope_column` value are linked, and a scope
    of up to `tile_rows` points is processed in a single task.
    """
    large_scopes = materialize(
        points.groupBy(scope_column).count().filter(col("count") > tile_rows),
        "large-scopes",
    )

    def build_scope_edges(group: pa.Table) -> pa.Table:
        return _build_spanning_edges(group, group, max_distance)

    small_scope_edges = (
        points.join(large_scopes, scope_column, "left_anti")
        .groupBy(scope_column)
        .applyInArrow(build_scope_edges, _EDGES_DDL)
    )
    if large_scopes.isEmpty():
        return small_scope_edges
    large_scope_points = points.join(large_scopes, scope_column, "left_semi")
    return small_scope_edges.unionByName(
        _link_large_scopes(large_scope_points, scope_column, max_distance, tile_rows)
    )
