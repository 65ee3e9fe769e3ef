"""Nearest-neighbour search by cosine distance, over all points or within the cells that a query probes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, lit, row_number

from cratewise.search.points import slice_batches, to_unit_vectors
from cratewise.search.tiles import TILE_ROWS, compare_in_tiles

# Broadcast up to this many queries (12 MB of vectors); larger query sets use a shuffle.
MAX_BROADCAST_QUERIES = 4096

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("distance", pa.float64())]
)
_HITS_DDL = "query_id bigint, id bigint, distance double"
_QUERIES_PER_BATCH = 256
_PAIRS_PER_BATCH = 8192
_DISTANCE_EPSILON = 1e-12


def _top_k_per_group(table: pa.Table, sort_columns: list[str], limit: int) -> pa.Table:
    """Return the first `limit` rows for each value of the leading sort column."""
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    group_keys = sorted_table[sort_columns[0]].to_numpy()
    is_top_k = np.ones(len(group_keys), bool)
    is_top_k[limit:] = group_keys[limit:] != group_keys[:-limit]
    return sorted_table.filter(is_top_k)


def _merge_top_hits(hits: list[pa.Table], limit: int) -> pa.Table:
    return _top_k_per_group(
        pa.concat_tables([_HITS_SCHEMA.empty_table(), *hits]),
        ["query_id", "distance", "id"],
        limit,
    )


def _compute_top_hits(
    query_ids: np.ndarray, query_vectors: np.ndarray, points: pa.Table, limit: int
) -> pa.Table:
    """Return each query's `limit` nearest neighbours among `points`.

    Floating-point rounding in a matrix product depends on row position, so the product only selects candidates.
    Their distances are then recomputed pair by pair, so that identical vectors tie exactly regardless of position.
    """
    points = _top_k_per_group(points, ["fingerprint", "id"], limit)
    ids = points["id"].to_numpy()
    vectors = to_unit_vectors(points)
    k, hits = min(limit, len(ids)), []
    for start in range(0, len(query_vectors) if k else 0, _QUERIES_PER_BATCH):
        similarity = query_vectors[start : start + _QUERIES_PER_BATCH] @ vectors.T
        threshold = np.partition(similarity, -k, axis=1)[:, [-k]] - _DISTANCE_EPSILON
        candidate_pairs = np.argwhere(similarity >= threshold) + [start, 0]
        for pairs in np.array_split(
            candidate_pairs, len(candidate_pairs) // _PAIRS_PER_BATCH + 1
        ):
            query_idx, point_idx = pairs.T
            distances = np.clip(
                1 - (query_vectors[query_idx] * vectors[point_idx]).sum(axis=1), 0, 2
            )
            hits.append(
                _merge_top_hits(
                    [
                        pa.table(
                            [query_ids[query_idx], ids[point_idx], distances],
                            schema=_HITS_SCHEMA,
                        )
                    ],
                    limit,
                )
            )
    return _merge_top_hits(hits, limit)


def _scan_with_broadcast_queries(
    queries: pa.Table, points: DataFrame, limit: int
) -> DataFrame:
    """Broadcast the queries and scan the points. Each task keeps and emits only its top `limit` hits per query."""
    probes = queries["probes"].combine_chunks()
    broadcast_queries = points.sparkSession.sparkContext.broadcast(
        (
            queries["id"].to_numpy(),
            to_unit_vectors(queries),
            probes.flatten().to_numpy(),
            pc.list_parent_indices(probes).to_numpy(),
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors, probe_cells, probe_query_idx = broadcast_queries.value
        top_hits = _HITS_SCHEMA.empty_table()
        for batch in slice_batches(batches):
            cells, hits = batch["cell"].to_numpy(), [top_hits]
            for cell in np.intersect1d(cells, probe_cells):
                query_idx = probe_query_idx[probe_cells == cell]
                hits.append(
                    _compute_top_hits(
                        query_ids[query_idx],
                        query_vectors[query_idx],
                        pa.table(batch.filter(cells == cell)),
                        limit,
                    )
                )
            top_hits = _merge_top_hits(hits, limit)
        yield from top_hits.to_batches()

    return points.select("cell", "id", "vector", "fingerprint").mapInArrow(
        scan_partition, _HITS_DDL
    )


def _rank_hits(hits: DataFrame, limit: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return hits.select("query_id", rank.alias("rank"), "id", "distance").filter(
        col("rank") <= limit
    )


def find_nearest_by_shuffle(
    queries: DataFrame, points: DataFrame, limit: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the same result as `find_nearest_in_cells` using a shuffle, which scales to any number of queries."""

    def search_tile(query_tile: pa.Table, point_tile: pa.Table) -> pa.Table:
        return _compute_top_hits(
            query_tile["id"].to_numpy(), to_unit_vectors(query_tile), point_tile, limit
        )

    exploded_queries = queries.withColumn("cell", explode("probes"))
    return _rank_hits(
        compare_in_tiles(
            exploded_queries, points, ["cell"], search_tile, _HITS_DDL, tile_rows
        ),
        limit,
    )


def find_nearest_in_cells(
    queries: DataFrame,
    points: DataFrame,
    limit: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `query_id`, `rank`, `id` and `distance` of the nearest points whose `cell` is in a query's `probes`."""
    if queries.count() > max_broadcast:
        return find_nearest_by_shuffle(queries, points, limit, tile_rows)
    return _rank_hits(
        _scan_with_broadcast_queries(
            queries.select("id", "vector", "probes").toArrow(), points, limit
        ),
        limit,
    )


def find_nearest_exact(
    queries: DataFrame, points: DataFrame, limit: int, **size_limits: int
) -> DataFrame:
    """Run an exact search by calling `find_nearest_in_cells` with a single cell. Ties are broken by lower id."""
    return find_nearest_in_cells(
        queries.withColumn("probes", array(lit(0))),
        points.withColumn("cell", lit(0)),
        limit,
        **size_limits
    )
