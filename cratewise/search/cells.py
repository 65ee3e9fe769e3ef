"""A hierarchical k-means tree of cells, built level by level until no cell is oversized.

All points start in the root cell. A *split* is a table of child centroids, with one row per parent cell. Each row
is trained within a task on a bounded sample, so nothing is collected or broadcast regardless of the cell count.
An *assignment* places a point in a `cell`, with `offset` as its distance from the centroid. `at_home` is true
for the point's home (primary) cell and false for cells that it only probes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from cratewise.functions.numbers import clamp
from cratewise.operators.relational import prepare_for_skew_join
from cratewise.schemas import EMBEDDING_DIM
from cratewise.search import kmeans
from cratewise.search.points import to_unit_vectors
from cratewise.sources.scratch import materialize

FAN_OUT = 256

# A cell id encodes its tree path in base FAN_OUT + 1; this many levels fit in a long.
MAX_LEVELS = 7

_ROOT_CELL = 0
_MIN_TOP_LEVEL_CELLS = 16
_BLOCK_ROWS = 4096
_ASSIGNMENT_COLUMNS = ("cell", "offset", "at_home")


class ChildCells(NamedTuple):
    """The child centroids of a split cell, with a lower bound on the number of points in each child."""

    centres: np.ndarray
    known_sizes: np.ndarray


# Maps (`kmeans.compute_centroid_gaps` output, child cells, `at_home` flags) to a mask of the children each row probes.
ProbeStrategy = Callable[[np.ndarray, ChildCells, np.ndarray], np.ndarray]


def home_only(gaps: np.ndarray, *_: object) -> np.ndarray:
    """Select only the nearest child for each point. This is the `ProbeStrategy` used for indexing."""
    return gaps.argmin(axis=1)[:, None] == np.arange(gaps.shape[1])


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row of `left` to each row of `right`."""
    squared = (
        (left * left).sum(axis=1, keepdims=True)
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.abs(squared))


def assign_to_root(points: DataFrame) -> DataFrame:
    """Assign every point to the root cell."""
    return points.withColumns(
        {
            "cell": lit(_ROOT_CELL).cast("bigint"),
            "offset": lit(1.0),
            "at_home": lit(True),
        }
    )


def _train_child_centroids(sample: pa.Table, least_distance: float) -> pa.Table:
    deduplicated = (
        sample.group_by("fingerprint")
        .aggregate([("vector", "min")])
        .sort_by("fingerprint")
    )
    deduplicated = deduplicated.rename_columns({"vector_min": "vector"})
    centroids = kmeans.fit_initial_clustering(
        deduplicated, sample["children"][0].as_py()
    ).centres
    centroids = centroids[
        ~np.tril(pairwise_distances(centroids, centroids) < least_distance, -1).any(
            axis=1
        )
    ]
    known_sizes = np.bincount(
        kmeans.find_nearest_centroid(to_unit_vectors(deduplicated), centroids),
        minlength=len(centroids),
    )
    return pa.table(
        {
            "cell": sample["cell"][:1],
            "centres": [centroids.tobytes()],
            "known_sizes": [known_sizes],
        }
    )


def split_oversized_cells(
    assignments: DataFrame,
    cell_rows: int,
    fan_out: int = FAN_OUT,
    least_distance: float = 0.0,
) -> DataFrame | None:
    """Train a split for the root, or for cells with over twice `cell_rows` home points; None if none can be split.

    Centroids are kept at least `least_distance` apart, so a cluster tighter than that remains a single cell.
    """
    home_points = assignments.filter("at_home")
    is_root = col("cell") == _ROOT_CELL
    target_children = greatest(
        ceil(col("count") / cell_rows), when(is_root, _MIN_TOP_LEVEL_CELLS)
    )
    oversized_cells = (
        home_points.groupBy("cell")
        .count()
        .filter(is_root | (col("count") > 2 * cell_rows))
    )
    is_sampled = (
        pmod(xxhash64("id", "cell"), "count")
        < col("children") * kmeans.SAMPLES_PER_CLUSTER
    )
    child_centroids = (
        home_points.join(prepare_for_skew_join(oversized_cells), "cell")
        .withColumn("children", clamp(target_children, 2, min(fan_out, FAN_OUT)))
        .filter(is_sampled)
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _train_child_centroids(sample, least_distance),
            "cell bigint, centres binary, known_sizes array<bigint>",
        )
    )
    split = materialize(child_centroids.filter(size("known_sizes") > 1), "split")
    return None if split.isEmpty() else split


def map_with_child_cells(
    df: DataFrame,
    split: DataFrame,
    func: Callable[[pa.Table, ChildCells], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to bounded blocks of the rows whose `cell` is in `split`, passing that cell's children."""
    block_counts = df.groupBy("cell").agg(
        ceil(count("*") / _BLOCK_ROWS).alias("blocks")
    )
    split = materialize(split.join(block_counts, "cell"), "blocks")

    def group_by_block(frame: DataFrame) -> GroupedData:
        return frame.select(*(col(name).alias(name) for name in frame.columns)).groupBy(
            "cell", "block"
        )

    def apply_to_block(block: pa.Table, split_row: pa.Table) -> pa.Table:
        centroids = np.frombuffer(split_row["centres"][0].as_py()).reshape(
            -1, EMBEDDING_DIM
        )
        return func(
            block, ChildCells(centroids, np.array(split_row["known_sizes"][0].as_py()))
        )

    salted_rows = df.join(split.select("cell", "blocks"), "cell").withColumn(
        "block", pmod(xxhash64("id"), "blocks")
    )
    replicated_split = split.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return (
        group_by_block(salted_rows)
        .cogroup(group_by_block(replicated_split))
        .applyInArrow(apply_to_block, schema)
    )


def assign_to_child_cells(
    assignments: DataFrame, split: DataFrame, probe_strategy: ProbeStrategy
) -> DataFrame:
    """Replace each assignment to a split cell with assignments to the probed children, and materialize the result."""
    passthrough_schema = assignments.drop(*_ASSIGNMENT_COLUMNS).schema
    passthrough_columns = passthrough_schema.names

    def assign_block(block: pa.Table, children: ChildCells) -> pa.Table:
        vectors = to_unit_vectors(block)
        at_home = block["at_home"].to_numpy()
        gaps = kmeans.compute_centroid_gaps(vectors, children.centres)
        row_idx, child_idx = probe_strategy(gaps, children, at_home).nonzero()
        assignment_arrays = [
            block["cell"].to_numpy()[row_idx] * (FAN_OUT + 1) + child_idx + 1,
            pairwise_distances(vectors, children.centres)[row_idx, child_idx],
            at_home[row_idx] & (gaps.argmin(axis=1)[row_idx] == child_idx),
        ]
        list_offsets = np.searchsorted(row_idx, np.arange(len(block) + 1)).astype(
            np.int32
        )
        assignment_lists = pa.ListArray.from_arrays(
            list_offsets,
            pa.StructArray.from_arrays(assignment_arrays, _ASSIGNMENT_COLUMNS),
        )
        return block.select(passthrough_columns).append_column(
            "places", assignment_lists
        )

    schema = f"{passthrough_schema.toDDL()}, places array<struct<cell bigint, offset double, at_home boolean>>"
    child_assignments = map_with_child_cells(
        assignments, split, assign_block, schema
    ).select(*passthrough_columns, inline("places"))
    return materialize(
        child_assignments.unionByName(assignments.join(split, "cell", "left_anti")),
        "visits",
    )
