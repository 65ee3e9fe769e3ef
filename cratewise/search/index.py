"""Approximate nearest-neighbour search: points are indexed in k-means cells, and a query probes only nearby cells.

The number of cells to probe depends on the data, so it is calibrated rather than configured. Calibration queries
are run with exact search, and each level's `margin` is chosen so that nearly all true neighbours lie in probed cells.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from cratewise.search import cells, kmeans
from cratewise.search.cells import ChildCells, ProbeStrategy
from cratewise.search.neighbours import find_nearest_exact, find_nearest_by_shuffle
from cratewise.search.points import sample_points, l2_normalize, to_unit_vectors
from cratewise.search.tiles import TILE_ROWS
from cratewise.sources.scratch import materialize

TARGET_RECALL = 0.98

# Comparing a query with this many points costs about as much as shuffling it to one more cell.
CELL_ROWS = 2048

_NUM_CALIBRATION_QUERIES = 256


class IndexLevel(NamedTuple):
    """One level of the cell tree: its split and the largest centroid gap worth probing."""

    split: DataFrame
    margin: float

    def probing(self, limit: int) -> ProbeStrategy:
        """Return a strategy that probes within the margin, widening it until `limit` candidates are guaranteed."""
        margin = self.margin

        def select_probes(
            gaps: np.ndarray, children: ChildCells, _: np.ndarray
        ) -> np.ndarray:
            order = gaps.argsort(axis=1)
            sizes = children.known_sizes[order]
            is_required = sizes.cumsum(axis=1) - sizes < limit
            required_gap = (np.take_along_axis(gaps, order, axis=1) * is_required).max(
                axis=1, keepdims=True
            )
            return gaps <= np.maximum(required_gap, margin)

        return select_probes


def build(
    points: DataFrame,
    limit: int,
    vague_queries: bool,
    recall: float = TARGET_RECALL,
    cell_rows: int = CELL_ROWS,
    fan_out: int = cells.FAN_OUT,
) -> tuple[DataFrame, list[IndexLevel]]:
    """Index materialized points, returning them with their `cell` along with the index levels.

    Each level is calibrated to reach `recall` on the `limit` nearest neighbours, using sampled points as queries.
    With `vague_queries`, calibration also covers blends of points and random noise, which simulate broad
    and off-topic searches.
    """
    assignments = cells.assign_to_root(points)
    levels = []
    ground_truth = None
    while (
        len(levels) < cells.MAX_LEVELS
        and (split := cells.split_oversized_cells(assignments, cell_rows, fan_out))
        is not None
    ):
        ground_truth = (
            _compute_ground_truth(points, limit, vague_queries)
            if ground_truth is None
            else ground_truth
        )
        # Safe to broadcast: `limit` rows for each of a fixed number of queries, regardless of the point count.
        true_neighbours = assignments.join(broadcast(ground_truth), "id")
        required_margins = cells.map_with_child_cells(
            true_neighbours, split, _compute_required_margins, "kind bigint, gap double"
        ).toArrow()
        gaps_by_kind = (
            required_margins.group_by("kind")
            .aggregate([("gap", "list")])["gap_list"]
            .to_pylist()
        )
        margins = [
            float(np.quantile(gaps, recall, method="higher")) for gaps in gaps_by_kind
        ]
        levels.append(IndexLevel(split, max(margins) if margins else levels[-1].margin))
        assignments = cells.assign_to_child_cells(assignments, split, cells.home_only)
    return assignments.drop("offset", "at_home"), levels


def with_probes(queries: DataFrame, levels: list[IndexLevel], limit: int) -> DataFrame:
    """Add a `probes` column of cells to search to materialized queries, with one row per query and probed cell."""
    assignments = cells.assign_to_root(queries)
    for level in levels:
        assignments = cells.assign_to_child_cells(
            assignments, level.split, level.probing(limit)
        )
    return assignments.select(*queries.columns, array("cell").alias("probes"))


def _compute_ground_truth(
    points: DataFrame, limit: int, vague_queries: bool
) -> DataFrame:
    """Return each exact neighbour's `id` with its calibration query's vector (`trial`) and `kind`, in one scan."""
    vectors_by_kind = _build_calibration_queries(
        to_unit_vectors(sample_points(points, _NUM_CALIBRATION_QUERIES)), vague_queries
    )
    packed_vectors = [
        row.tobytes() for row in np.concatenate(vectors_by_kind).astype(np.float32)
    ]
    query_ids = np.arange(len(packed_vectors))
    queries = points.sparkSession.createDataFrame(
        pa.table(
            {
                "id": query_ids,
                "vector": packed_vectors,
                "kind": query_ids // len(vectors_by_kind[0]),
            }
        )
    )
    ground_truth = find_nearest_exact(queries, points, limit).join(
        queries.toDF("query_id", "trial", "kind"), "query_id"
    )
    return materialize(ground_truth.select("id", "trial", "kind"), "trials")


def _compute_required_margins(answers: pa.Table, children: ChildCells) -> pa.Table:
    """Return the margin each calibration query needs to probe the child cell containing its true neighbour."""
    gaps = kmeans.compute_centroid_gaps(
        to_unit_vectors(pa.table({"vector": answers["trial"]})), children.centres
    )
    neighbour_child_idx = kmeans.find_nearest_centroid(
        to_unit_vectors(answers), children.centres
    )
    return pa.table(
        {
            "kind": answers["kind"],
            "gap": gaps[np.arange(len(answers)), neighbour_child_idx],
        }
    )


def _build_calibration_queries(
    vectors: np.ndarray, vague_queries: bool
) -> list[np.ndarray]:
    if not vague_queries:
        return [vectors]
    rng = np.random.default_rng(0)
    base, other = vectors[
        rng.integers(len(vectors), size=(2, _NUM_CALIBRATION_QUERIES))
    ]
    noise = l2_normalize(rng.normal(size=base.shape))
    blended = base + 0.9 * other
    noisy = base + 3 * noise
    near_mean = vectors.mean(axis=0) + 0.2 * noise
    return [
        base,
        noise,
        l2_normalize(blended),
        l2_normalize(noisy),
        l2_normalize(near_mean),
    ]


def find_similar_points(
    points: DataFrame,
    limit: int,
    recall: float = TARGET_RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `rank`, `similar_id` and `distance` of each materialized point's approximate nearest neighbours.

    A point is never its own neighbour. Duplicate vectors are queried once, and only as many duplicates are
    indexed as can appear in a result.
    """
    duplicate_rank = row_number().over(Window.partitionBy("fingerprint").orderBy("id"))
    candidates = materialize(
        points.withColumn("copy_no", duplicate_rank).filter(
            col("copy_no") <= limit + 1
        ),
        "filed",
    )
    indexed_points, levels = build(
        candidates, limit + 1, vague_queries=False, recall=recall
    )
    queries = with_probes(candidates.filter(col("copy_no") == 1), levels, limit + 1)
    hits = find_nearest_by_shuffle(queries, indexed_points, limit + 1, tile_rows)
    neighbour_lists = (
        hits.groupBy(col("query_id").alias("id"))
        .agg(
            sort_array(
                collect_list(struct("distance", col("id").alias("similar_id")))
            ).alias("hits")
        )
        .join(candidates.select("id", "fingerprint"), "id")
    )
    hits_excluding_self = F.slice(
        F.filter("hits", lambda hit: hit["similar_id"] != col("id")), 1, limit
    )
    return (
        points.join(neighbour_lists.drop("id"), "fingerprint")
        .select("id", posexplode(hits_excluding_self).alias("index", "hit"))
        .select(
            "id", (col("index") + 1).alias("rank"), "hit.similar_id", "hit.distance"
        )
    )
