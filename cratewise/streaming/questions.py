"""Streaming jobs over model responses and audit records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from cratewise.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    periods_since_epoch,
)
from cratewise.operators.audit import is_failed
from cratewise.operators.relational import union_all
from cratewise.questions.models import SQL_REPLAY_MODEL
from cratewise.questions.replies import is_accepted, replay_recorded_statements
from cratewise.sources.layouts import PartitionSpec
from cratewise.sources.scratch import materialize
from cratewise.sources.warehouse import Transaction, Warehouse
from cratewise.streaming.sink import fold, start_idempotent_sink

ACCEPTED_RUNS = "accepted_runs"
REFUSED_RUNS = "refused_runs"
FAILURE_EPISODES = "failure_episodes"

_MODEL_PARTITION_SPEC = PartitionSpec("pmod(xxhash64(model), 16)")


def screen_questions(
    runs: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate runs and append each, with its verdict, to the accepted or refused table. No statement is executed."""
    run_columns = ["run_id", "asked_at", "model"]

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = batch_df.distinct()
        if ACCEPTED_RUNS in txn:
            # The range filter lets the scan skip files whose runs are older than any in this batch.
            in_id_range = col("run_id").between(
                *batch_df.agg(F.min("run_id"), F.max("run_id")).first()
            )
            new_df = new_df.join(
                union_all([txn[ACCEPTED_RUNS], txn[REFUSED_RUNS]]).filter(in_id_range),
                "run_id",
                "left_anti",
            )
        screened_df = materialize(
            replay_recorded_statements(new_df).select(
                *run_columns, "statement", "verdict"
            ),
            "runs",
        )
        txn.append_all(
            {
                ACCEPTED_RUNS: screened_df.filter(is_accepted()),
                REFUSED_RUNS: screened_df.filter(~is_accepted()),
            }
        )

    responses_df = runs.select(
        *run_columns, "backend", SQL_REPLAY_MODEL.statuses, SQL_REPLAY_MODEL.reply
    )
    return start_idempotent_sink(
        responses_df, warehouse, "screen_questions", stage_batch, every
    )


def _merge_failure_intervals(intervals_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each model's failure intervals that overlap or are at most `gap_micros` microseconds apart."""
    model_window = Window.partitionBy("model").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        model_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", micros_between(max_previous_end, "started_at") > gap_micros
        )
        .withColumn("episode", count_if("opens").over(model_window))
        .groupBy("model", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failure_count").alias("failure_count"),
        )
        .drop("episode")
    )


def failure_episodes(
    audit_log: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each model's failures into episodes that end after more than `gap_minutes` without a failure.

    Failures in the same time bucket of `gap_minutes` always share an episode, so they are pre-aggregated. Each
    model then has at most one interval per bucket, regardless of the number of failures.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def merge_episodes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return _merge_failure_intervals(existing_df.unionByName(new_df), gap_micros)

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        intervals_df = batch_df.groupBy(
            "model", periods_since_epoch("asked_at", gap_micros).alias("slot")
        ).agg(
            F.min("asked_at").alias("started_at"),
            F.max("asked_at").alias("ended_at"),
            count("*").alias("failure_count"),
        )
        fold(
            txn,
            FAILURE_EPISODES,
            intervals_df.drop("slot"),
            _MODEL_PARTITION_SPEC,
            merge_episodes,
        )

    return start_idempotent_sink(
        audit_log.filter(is_failed()).select("model", "asked_at"),
        warehouse,
        FAILURE_EPISODES,
        stage_batch,
        every,
    )
