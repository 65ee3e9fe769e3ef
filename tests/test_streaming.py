"""Test that streaming results match batch results regardless of arrival order and across restarts."""

import random
import zlib
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cratewise.jobs.imports import FILE_VERDICTS_TABLE
from cratewise.jobs.loads import compact
from cratewise.operators.orders import with_line_totals
from cratewise.plans.definitions import build_sql
from cratewise.sources.files import resolve_arrow_path
from cratewise.sources.warehouse import Transaction, Snapshot, Warehouse
from cratewise.streaming import logistics, orders, questions, sink
from cratewise.streaming.sink import RunningTotals, read_file_stream, replay_table
from tests.comparison import assert_matches_sql, row_counts
from tests.rows import (
    make_arrow_table,
    audit_record,
    customer_row,
    delivery_row,
    export_row,
    order_header_row,
    instant,
    order_line_row,
    product_row,
    read_rows,
    stored,
)


class Feed(NamedTuple):
    """Test harness that writes files to a streaming job's source directories and processes one file per micro-batch."""

    warehouse: Warehouse
    inbox: Path
    job: object
    tables: tuple[str, ...]

    def drop(self, **rows: list[dict]) -> "Feed":
        for table in self.tables:
            (folder := self.inbox / table).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows.get(table, [])),
                temp_file := folder / ".arriving",
            )
            temp_file.rename(folder / f"{len(list(folder.iterdir()))}.parquet")
        return self

    def catch_up(self) -> Snapshot:
        streams = [
            read_file_stream(self.warehouse.spark, table, str(self.inbox / table), 1)
            for table in self.tables
        ]
        self.job(*streams, self.warehouse).awaitTermination()
        return self.warehouse.snapshot()


def split_into_thirds(folder: str, table: str) -> list[list[dict]]:
    """Randomly split a table's rows into three batches, keeping rows from the same export file together."""
    rng, batches = random.Random(5), [[], [], []]
    for row in read_rows(folder, table):
        batches[
            (
                zlib.crc32(row["source_file"].encode()) % 3
                if "source_file" in row
                else rng.randrange(3)
            )
        ].append(row)
    return batches


@pytest.fixture
def after_two_crashes(medium_folder, warehouse_from, tmp_path, monkeypatch):
    """Return a function that runs a job over three batches, crashing just after one commit and just before another."""
    original_publish = Transaction.publish

    def crash_before_commit(_: Transaction) -> None:
        raise RuntimeError("staged crash")

    def crash_after_commit(txn: Transaction) -> None:
        original_publish(txn)
        crash_before_commit(txn)

    def run_job(job, *tables: str) -> Snapshot:
        warehouse = warehouse_from(medium_folder)
        if job is orders.import_orders:
            txn = warehouse.draft()
            txn.clear("order_headers")
            txn.clear("order_lines")
            txn.publish()
        feed = Feed(warehouse, tmp_path, job, tables)
        batches = {table: split_into_thirds(medium_folder, table) for table in tables}
        for batch_index, failing_publish in enumerate(
            (None, crash_after_commit, crash_before_commit)
        ):
            feed.drop(**{table: batches[table][batch_index] for table in tables})
            if failing_publish:
                with monkeypatch.context() as patched, pytest.raises(
                    StreamingQueryException, match="staged crash"
                ):
                    patched.setattr(Transaction, "publish", failing_publish)
                    feed.catch_up()
            snapshot = feed.catch_up()
        return snapshot

    return run_job


@pytest.mark.parametrize(
    ("plan", "job", "tables", "result"),
    [
        (
            "stream_reject_counts",
            orders.count_rejects,
            ["accounting_export"],
            orders.REJECT_COUNTS,
        ),
        (
            "stream_daily_margin",
            orders.daily_margin,
            ["order_lines"],
            orders.DAILY_MARGIN,
        ),
        (
            "stream_unshipped_orders",
            orders.unshipped_orders,
            ["order_headers", "deliveries"],
            orders.UNSHIPPED_ORDERS,
        ),
        (
            "stream_delivery_kpis",
            logistics.route_windows,
            ["deliveries"],
            logistics.ROUTE_WINDOWS,
        ),
        (
            "stream_stock_levels",
            logistics.stock_levels,
            ["storage_costs"],
            logistics.STOCK_LEVELS,
        ),
        (
            "stream_audit_failures",
            questions.failure_episodes,
            ["query_audit"],
            questions.FAILURE_EPISODES,
        ),
    ],
)
def test_streaming_output_matches_batch_result(
    after_two_crashes, medium_folder, plan, job, tables, result
):
    snapshot = after_two_crashes(job, *tables)
    actual_df = (
        result.read(snapshot) if isinstance(result, RunningTotals) else snapshot[result]
    )
    assert_matches_sql(actual_df, medium_folder, build_sql(plan))


def test_streaming_import_matches_full_rebuild(after_two_crashes, medium_folder):
    snapshot = after_two_crashes(orders.import_orders, "accounting_export")
    totals_df = with_line_totals(snapshot).select(
        "order_id",
        "source_file",
        "customer_id",
        "order_date",
        "line_count",
        "cartons",
        "revenue",
    )
    verdicts_df = snapshot[FILE_VERDICTS_TABLE].drop(
        "rows_in", "clean_rows", "first_row", "last_row"
    )
    assert_matches_sql(totals_df, medium_folder, build_sql("stream_import_orders"))
    assert_matches_sql(
        snapshot[orders.QUARANTINE], medium_folder, build_sql("quarantine_rejects")
    )
    assert_matches_sql(verdicts_df, medium_folder, build_sql("check_export_files"))
    assert (
        max(row_counts(snapshot["order_lines"].select("order_line_id")).values()) == 1
    )


def test_question_runs_are_routed_exactly_once(after_two_crashes, medium_folder):
    snapshot = after_two_crashes(questions.screen_questions, "question_runs")
    for table, comparison in (
        (questions.ACCEPTED_RUNS, "="),
        (questions.REFUSED_RUNS, "<>"),
    ):
        expected_sql = f"{build_sql('stream_screen_questions')} WHERE verdict {comparison} 'accepted'"
        assert_matches_sql(snapshot[table], medium_folder, expected_sql)


def test_running_stream_picks_up_new_files(spark, odd_folder, warehouse_from, tmp_path):
    warehouse = warehouse_from(odd_folder)
    feed = Feed(warehouse, tmp_path, logistics.stock_levels, ("storage_costs",)).drop()
    query = logistics.stock_levels(
        read_file_stream(spark, "storage_costs", f"{tmp_path}/storage_costs"),
        warehouse,
        "1 second",
    )
    try:
        for count, day in enumerate(["2024-05-02", "2024-05-01"], start=1):
            feed.drop(storage_costs=[stored(count, day)])
            query.processAllAvailable()
            stock_level = logistics.STOCK_LEVELS.read(warehouse.snapshot()).first()
            assert (
                stock_level.last_date.day,
                stock_level.pallets,
                stock_level.row_count,
            ) == (2, 12, count)
    finally:
        query.stop()


def test_concurrent_streams_write_to_same_warehouse(small_folder, warehouse_from):
    warehouse = warehouse_from(small_folder)
    snapshot = warehouse.snapshot()
    queries = [
        orders.daily_margin(replay_table(snapshot, "order_lines"), warehouse),
        logistics.stock_levels(replay_table(snapshot, "storage_costs"), warehouse),
    ]
    for query in queries:
        query.awaitTermination()
    assert_matches_sql(
        warehouse.snapshot()[orders.DAILY_MARGIN],
        small_folder,
        build_sql("stream_daily_margin"),
    )
    assert_matches_sql(
        logistics.STOCK_LEVELS.read(warehouse.snapshot()),
        small_folder,
        build_sql("stream_stock_levels"),
    )


def test_late_arriving_older_file_does_not_overwrite_newer_data(
    odd_folder, warehouse_from, tmp_path
):
    feed = Feed(
        warehouse_from(odd_folder),
        tmp_path,
        orders.import_orders,
        ("accounting_export",),
    )
    for source_file, line_count, expected in (
        ("b", 2, {("b",): 2}),
        ("a", 3, {("b",): 2}),
        ("c", 1, {("c",): 1}),
    ):
        snapshot = feed.drop(
            accounting_export=[
                export_row(source_file, 4 + n) for n in range(line_count)
            ]
        ).catch_up()
        assert (
            row_counts(
                snapshot["order_lines"].filter("order_id = 100").select("source_file")
            )
            == expected
        )


def test_orders_match_deliveries_regardless_of_arrival_order(
    empty_folder, warehouse_from, tmp_path
):
    feed = Feed(
        warehouse_from(empty_folder),
        tmp_path,
        orders.unshipped_orders,
        ("order_headers", "deliveries"),
    )
    first_snapshot = feed.drop(
        order_headers=[order_header_row(1)], deliveries=[delivery_row(1, 2)]
    ).catch_up()
    second_snapshot = feed.drop(
        order_headers=[order_header_row(2)], deliveries=[delivery_row(2, 1)]
    ).catch_up()
    assert [
        row.order_id for row in first_snapshot[orders.UNSHIPPED_ORDERS].collect()
    ] == [1]
    assert second_snapshot[orders.UNSHIPPED_ORDERS].isEmpty()


def test_late_arriving_failure_merges_adjacent_episodes(
    empty_folder, warehouse_from, tmp_path
):
    def make_failures(*times: str) -> list[dict]:
        return [
            audit_record(audit_id, f"2025-01-01 {time}", error="")
            for audit_id, time in enumerate(times)
        ]

    feed = Feed(
        warehouse_from(empty_folder),
        tmp_path,
        questions.failure_episodes,
        ("query_audit",),
    )
    assert (
        feed.drop(query_audit=make_failures("10:10", "11:10"))
        .catch_up()[questions.FAILURE_EPISODES]
        .count()
        == 2
    )
    merged_df = feed.drop(query_audit=make_failures("10:40")).catch_up()[
        questions.FAILURE_EPISODES
    ]
    assert list(row_counts(merged_df)) == [
        (None, instant("2025-01-01 10:10"), instant("2025-01-01 11:10"), 3)
    ]


def test_running_totals_append_segments_until_compacted(
    odd_folder, warehouse_from, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "_CHANGES_KEPT_APART", 2)
    feed = Feed(
        warehouse_from(odd_folder), tmp_path, logistics.stock_levels, ("storage_costs",)
    )
    snapshots = [
        feed.drop(storage_costs=[stored(n, "2024-05-01")]).catch_up() for n in range(3)
    ]
    first, second, third = (
        set(snapshot.stored[logistics.STOCK_LEVELS.name].segments)
        for snapshot in snapshots
    )
    assert first < second and len(third) == 1
    assert [
        logistics.STOCK_LEVELS.read(snapshot).first().pallets for snapshot in snapshots
    ] == [12, 24, 36]


def test_order_line_batch_prunes_unrelated_header_partitions(
    folder_of, warehouse_from, tmp_path
):
    headers = [order_header_row(1), order_header_row(9 << 20)]
    warehouse = warehouse_from(
        folder_of(
            products=[product_row(1)],
            customers=[customer_row(1)],
            order_headers=headers,
        )
    )
    _, unrelated_segment = (
        compact(warehouse, "order_headers").stored["order_headers"].segments
    )
    # Corrupt the unrelated partition so the test fails if it is read.
    next(
        Path(resolve_arrow_path(unrelated_segment.path)[1]).glob("*.parquet")
    ).write_bytes(b"not Parquet")
    feed = Feed(warehouse, tmp_path, orders.daily_margin, ("order_lines",))
    assert (
        feed.drop(order_lines=[order_line_row(1)])
        .catch_up()[orders.DAILY_MARGIN]
        .first()
        .margin
        == 340
    )


def test_stream_with_replaced_checkpoint_fails_instead_of_skipping_batches(
    odd_folder, warehouse_from, tmp_path
):
    feed = Feed(
        warehouse_from(odd_folder), tmp_path, logistics.stock_levels, ("storage_costs",)
    )
    previous_snapshot = feed.drop(storage_costs=[stored(1, "2024-05-01")]).catch_up()
    txn_without_checkpoint = warehouse_from(odd_folder).draft()
    txn_without_checkpoint.notes.update(previous_snapshot.notes)
    with pytest.raises(StreamingQueryException, match="was replaced"):
        feed._replace(warehouse=txn_without_checkpoint.publish().warehouse).catch_up()
