"""Pairwise comparison of the points in each group, tiled to bound task size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cratewise.operators.relational import union_all
from cratewise.sources.scratch import materialize

TILE_ROWS = 4096


def compare_in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    group_cols: Sequence[str],
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply `compare_fn` so that each left point is compared with each right point in its group exactly once.

    A side of a group that exceeds `tile_rows` is hash-partitioned into blocks of about that size, and each pair
    of blocks is a unit of work. Point pairs exist only inside a matrix product and are never materialized as rows.
    """
    dfs_by_side = {"left": left_df, "right": right_df}
    block_counts_df = materialize(
        union_all(
            points_df.select(*group_cols, lit(side).alias("side"))
            for side, points_df in dfs_by_side.items()
        )
        .groupBy(*group_cols)
        .agg(
            *(
                ceil(count_if(col("side") == side) / tile_rows).alias(f"{side}_blocks")
                for side in dfs_by_side
            )
        )
        .filter((col("left_blocks") > 0) & (col("right_blocks") > 0)),
        "blocks",
    )
    tile_cols = (*group_cols, "left_block", "right_block")

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        return (
            dfs_by_side[side]
            .join(block_counts_df, list(group_cols))
            .withColumn(f"{side}_block", pmod(xxhash64("id"), col(f"{side}_blocks")))
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .select(
                *(
                    col(name).alias(name)
                    for name in (*tile_cols, "id", "vector", "fingerprint")
                )
            )
            .groupBy(*tile_cols)
        )

    return (
        group_by_tile("left", "right")
        .cogroup(group_by_tile("right", "left"))
        .applyInArrow(compare_fn, output_schema)
    )
