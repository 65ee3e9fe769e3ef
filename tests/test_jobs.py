"""Tests for loads and other warehouse jobs: idempotency, atomicity and validation failures."""

import datetime as dt
import logging

import pytest
from pyspark.sql.functions import col, lit

from cratewise import schemas
from cratewise.calendars import Calendar
from cratewise.jobs import audit_log, imports, loads, logistics, run_log, summaries
from cratewise.operators import views
from cratewise.operators.quality import (
    ConstraintError,
    find_foreign_key_violations,
    find_unique_key_violations,
)
from cratewise.sources.warehouse import Transaction, open_tables
from tests.comparison import assert_same_rows, row_counts
from tests.odd_tables import HUGE_ID
from tests.rows import (
    customer_row,
    delivery_row,
    export_row,
    make_df,
    order_header_row,
    order_line_row,
    product_row,
    collect_records,
    stored,
    supplier_row,
)

ORDER_TABLES = ("order_headers", "order_lines")
LOAD_JOBS = [imports.import_orders, imports.upsert_orders, imports.append_with_new_keys]


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


@pytest.mark.parametrize("load", LOAD_JOBS)
def test_load_is_atomic_and_idempotent(odd_folder, warehouse_from, monkeypatch, load):
    warehouse = warehouse_from(odd_folder)
    before = warehouse.snapshot()
    export_df = before["accounting_export"]
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(Transaction, "publish", stop)
        load(warehouse, export_df)
    assert warehouse.snapshot().stored == before.stored

    first_run = load(warehouse, export_df)
    second_run = load(warehouse, export_df.repartition(5))
    for name in ORDER_TABLES:
        assert_same_rows(second_run[name], first_run[name])
    assert_same_rows(imports.read_rejects(second_run), imports.read_rejects(first_run))
    assert (
        find_unique_key_violations(second_run)
        .filter(col("rule").isin(*ORDER_TABLES))
        .isEmpty()
    )


def test_import_reports_row_counts_and_file_verdicts(
    odd_folder, warehouse_from, caplog
):
    warehouse = warehouse_from(odd_folder)
    with caplog.at_level(logging.INFO, "cratewise"):
        published = imports.import_orders(
            warehouse, warehouse.snapshot()["accounting_export"]
        )

    assert "21 rows in: 6 quarantined, 15 clean; 3 orders, 4 lines out" in caplog.text
    assert published.notes["next_order_id"] == HUGE_ID + 1
    accepted_files = {
        row["source_file"]
        for row in collect_records(published[imports.FILE_VERDICTS_TABLE])
        if row["accepted"]
    }
    assert accepted_files == {"b", "é resent", "nothing clean"}
    assert set(
        row_counts(
            published["order_headers"].select("order_id", "customer_id", "source_file")
        )
    ) == {
        (100, 2, "é resent"),
        (101, 1, "b"),
        (HUGE_ID, HUGE_ID, "b"),
    }


def test_product_name_collision_rejects_all_files(folder_of, warehouse_from):
    products = [
        product_row(1, "Blood Orange"),
        product_row(2, "Red Plum"),
        product_row(3, "Plum - Red"),
    ]
    warehouse = warehouse_from(
        folder_of(products=products, customers=[customer_row(1)])
    )
    published = imports.import_orders(
        warehouse, make_df(warehouse.spark, "accounting_export", [export_row("a", 4)])
    )
    assert published["order_lines"].isEmpty()
    assert published[imports.FILE_VERDICTS_TABLE].first().name_collisions == 1


def test_upsert_preserves_other_lines_and_rewrites_only_affected_partitions(
    spark, odd_folder, warehouse_from
):
    warehouse = warehouse_from(odd_folder)
    existing_lines_df = warehouse.snapshot()["order_lines"]
    first = imports.upsert_orders(
        warehouse, make_df(spark, "accounting_export", [export_row("a", 4, 100)])
    )
    second = imports.upsert_orders(
        warehouse, make_df(spark, "accounting_export", [export_row("b", 4, 5 << 20)])
    )

    assert set(first.stored["order_lines"].segments) < set(
        second.stored["order_lines"].segments
    )
    lines_df = second["order_lines"].select(*schemas.ORDER_LINES.names)
    is_upserted = col("order_id").isin(100, 5 << 20)
    assert_same_rows(
        lines_df.filter(~is_upserted), existing_lines_df.filter(~is_upserted)
    )
    assert sorted(
        row.order_line_id for row in lines_df.filter(is_upserted).collect()
    ) == [HUGE_ID + 1, HUGE_ID + 2]


def make_dimension_feeds(spark, supplier_name="Orchard", region="South"):
    products_df = make_df(spark, "products", [product_row(70), product_row(9)]).drop(
        "supplier_id", "unit", "embedding"
    )
    return (
        make_df(
            spark,
            "suppliers",
            [supplier_row(30), supplier_row(10), supplier_row(20, "orchard")],
        ),
        products_df.withColumn("supplier_name", lit(supplier_name)),
        make_df(spark, "customers", [customer_row(5, region=region)]),
    )


def test_load_dimensions_resets_surrogate_keys_resolves_names_and_truncates_facts(
    spark, odd_folder, warehouse_from
):
    calendar = Calendar.parse("2026-01-01/2026-01-31")
    loaded = loads.load_dimensions(
        warehouse_from(odd_folder), *make_dimension_feeds(spark), calendar
    )

    assert set(row_counts(loaded["suppliers"].select("supplier_id", "feed_id"))) == {
        (1, 10),
        (2, 20),
        (3, 30),
    }
    assert set(
        row_counts(
            loaded["products"].select(
                "product_id", "feed_id", "supplier_id", "unit", "brand"
            )
        )
    ) == {
        (1, 9, 3, "carton", None),
        (2, 70, 3, "carton", None),
    }
    assert loaded.calendar == calendar and loaded["dates"].count() == 31
    assert all(loaded[name].isEmpty() for name in schemas.FACTS)


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"supplier_name": "Orchard "}, "supplier_id is null"),
        ({"region": None}, "region is null"),
    ],
)
def test_invalid_dimension_feeds_are_rejected(
    spark, odd_folder, warehouse_from, fault, message
):
    warehouse = warehouse_from(odd_folder)
    with pytest.raises(ConstraintError, match=message):
        loads.load_dimensions(warehouse, *make_dimension_feeds(spark, **fault))
    assert warehouse.current_version() == 1


def test_views_use_published_calendar(odd_folder, warehouse_from):
    published = loads.load_calendar(
        warehouse_from(odd_folder), Calendar.parse("2023-01-01/2023-12-31")
    )
    views.register(published, views.SALES_VIEW)
    assert list(
        row_counts(
            published.spark.sql("SELECT order_line_id, year FROM v_sales_margin")
        )
    ) == [(6, 2023)]


@pytest.mark.parametrize(
    ("facts", "message"),
    [
        (
            {"order_headers": [order_header_row(1), order_header_row(1, 2)]},
            "order_headers.order_id repeats in 2 rows",
        ),
        (
            {"order_lines": [order_line_row(1, price=None)]},
            "order_lines.unit_price is null in 1 rows",
        ),
    ],
)
def test_invalid_facts_are_not_published(
    spark, odd_folder, folder_of, warehouse_from, facts, message
):
    warehouse = warehouse_from(odd_folder)
    with pytest.raises(ConstraintError, match=message):
        loads.reload_facts(warehouse, open_tables(spark, folder_of(**facts)))
    assert warehouse.current_version() == 1

    reloaded = loads.reload_facts(
        warehouse, open_tables(spark, folder_of(order_headers=[order_header_row(41)]))
    )
    assert [reloaded[name].count() for name in schemas.FACTS] == [1, 0, 0, 0]
    assert reloaded.notes["next_order_id"] == 42


def test_constraint_error_counts_all_nulls_and_duplicates(
    spark, empty_folder, folder_of, warehouse_from
):
    lines = [
        order_line_row(1),
        order_line_row(2, None),
        order_line_row(2, price=None),
        order_line_row(None),
        order_line_row(None, price=None),
    ]
    with pytest.raises(ConstraintError) as exc_info:
        loads.reload_facts(
            warehouse_from(empty_folder),
            open_tables(spark, folder_of(order_lines=lines)),
        )
    assert set(str(exc_info.value).split("; ")) == {
        "order_lines.order_line_id is null in 2 rows",
        "order_lines.order_id is null in 1 rows",
        "order_lines.unit_price is null in 2 rows",
        "order_lines.order_line_id repeats in 4 rows",
    }


def test_reload_resets_next_ids_from_max_loaded_id(
    spark, empty_folder, folder_of, warehouse_from
):
    warehouse = warehouse_from(empty_folder)
    for ids in ([3, 7], [3, 7], [7, 90], [5], [], [-9, -4], [-4, 0]):
        folder = folder_of(
            order_headers=[order_header_row(n) for n in ids],
            order_lines=[order_line_row(2 * n) for n in ids],
        )
        metadata = loads.reload_facts(warehouse, open_tables(spark, folder)).notes
        max_id = max(ids, default=0)
        assert (metadata["next_order_id"], metadata["next_line_id"]) == (
            max_id + 1,
            2 * max_id + 1,
        )


def test_incremental_refresh_matches_full_rebuild_and_rewrites_only_affected_months(
    small_folder, warehouse_from
):
    warehouse = warehouse_from(small_folder)
    tables = warehouse.snapshot()
    is_before_cutoff = col("order_date") < dt.date(2025, 10, 15)
    initial_tables = tables.using(
        order_headers=tables["order_headers"].filter(is_before_cutoff)
    )
    initial = summaries.refresh_monthly_sales(warehouse, initial_tables)
    new_sales_df = views.sales(tables).filter(~is_before_cutoff)
    refreshes = [
        summaries.refresh_monthly_sales(warehouse, tables, new_sales_df)
        for _ in range(2)
    ]
    rebuilt = summaries.refresh_monthly_sales(warehouse, tables)

    for refreshed in refreshes:
        assert_same_rows(
            refreshed[summaries.MONTHLY_SALES_TABLE],
            rebuilt[summaries.MONTHLY_SALES_TABLE],
        )
        before, after = (
            set(snapshot.stored[summaries.MONTHLY_SALES_TABLE].segments)
            for snapshot in (initial, refreshed)
        )
        assert sorted(segment.part for segment in after - before) == [
            "2025-10-01",
            "2025-11-01",
            "2025-12-01",
        ]


SPARSE_ORDER_IDS = [100, 5 << 20, 261 << 20]


@pytest.mark.parametrize("writer", ["import", "reload", "compact"])
def test_upsert_skips_unaffected_partitions_after_any_writer(
    spark, folder_of, warehouse_from, writer
):
    folder = folder_of(
        products=[product_row(1, "Blood Orange")],
        customers=[customer_row(1)],
        order_headers=[order_header_row(order_id) for order_id in SPARSE_ORDER_IDS],
        order_lines=[
            order_line_row(n, order_id) for n, order_id in enumerate(SPARSE_ORDER_IDS)
        ],
        accounting_export=[
            export_row("a", 4 + n, order_id)
            for n, order_id in enumerate(SPARSE_ORDER_IDS)
        ],
    )
    warehouse = warehouse_from(folder)
    if writer == "import":
        before = imports.import_orders(
            warehouse, warehouse.snapshot()["accounting_export"]
        )
    elif writer == "reload":
        before = loads.reload_facts(warehouse, open_tables(spark, folder))
    else:
        loads.compact(warehouse, *ORDER_TABLES)
        before = loads.compact(warehouse, *ORDER_TABLES)
    after = imports.upsert_orders(
        warehouse,
        make_df(spark, "accounting_export", [export_row("b", 4, SPARSE_ORDER_IDS[1])]),
    )
    for name in ORDER_TABLES:
        old_files = set(before[name].inputFiles())
        new_files = set(after[name].inputFiles())
        assert (
            len(old_files & new_files),
            len(new_files - old_files),
            after[name].count(),
        ) == (2, 1, 3)


def test_run_log_retains_previous_runs_and_records_failure_cause(
    odd_folder, warehouse_from, monkeypatch
):
    warehouse = warehouse_from(odd_folder)
    export_df = warehouse.snapshot()["accounting_export"]
    imports.import_orders(warehouse, export_df, logging.WARNING)
    monkeypatch.setattr(imports, "receive", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        imports.import_orders(warehouse, export_df)
    entries = collect_records(run_log.read_log(warehouse).orderBy("logged_at"))
    assert [entry["level"] for entry in entries] == ["WARNING"] * 3 + ["INFO", "ERROR"]
    assert (entries[-2]["event"], entries[-1]["detail"]) == (
        "start",
        "ZeroDivisionError: division by zero",
    )
    assert len({entry["run"] for entry in entries}) == 2


def test_append_logistics_continues_id_sequence_and_is_idempotent(
    spark, folder_of, warehouse_from, caplog
):
    warehouse = warehouse_from(
        folder_of(
            products=[product_row(1)],
            order_headers=[order_header_row(1)],
            deliveries=[delivery_row(40)],
        )
    )

    def append_batch(deliveries: list[dict], storage_costs: list[dict]):
        feeds = make_df(spark, "deliveries", deliveries), make_df(
            spark, "storage_costs", storage_costs
        )
        return logistics.append_logistics(warehouse, *feeds)

    initial_deliveries = [
        delivery_row(9, temp_excursion=True),
        delivery_row(7),
        delivery_row(8, order_id=404),
    ]
    storage_costs = [
        stored(1, "2024-03-01"),
        stored(2, "2031-03-01"),
        stored(3, "2031-03-01", product_id=404),
    ]
    with caplog.at_level(logging.INFO, "cratewise"):
        first = append_batch(initial_deliveries, storage_costs)
    assert (
        "2 deliveries with 1 breaches and 1 storage rows loaded; 3 rows refused"
        in caplog.text
    )
    assert append_batch(initial_deliveries, storage_costs).version == first.version
    second = append_batch([*initial_deliveries, delivery_row(1)], [])

    delivery_ids_df = second["deliveries"].select("delivery_id", "source_id", "batch")
    assert set(row_counts(delivery_ids_df)) == {
        (40, None, None),
        (41, 7, 1),
        (42, 9, 1),
        (43, 1, 2),
    }
    assert set(first["deliveries"].inputFiles()) < set(
        second["deliveries"].inputFiles()
    )
    quarantined_df = second[logistics.quarantine_table_name("storage_costs")].select(
        "source_id", "reason"
    )
    assert row_counts(quarantined_df) == {
        (2, "outside_calendar"): 1,
        (3, "unknown_product"): 1,
    }
    assert second[logistics.quarantine_table_name("deliveries")].count() == 1


def test_load_star_schema_cascades_rejections_to_child_rows_and_is_atomic(
    spark, odd_folder, folder_of, warehouse_from, monkeypatch
):
    folder = folder_of(
        suppliers=[supplier_row(1)],
        products=[product_row(1), product_row(2, supplier_id=404)],
        customers=[customer_row(1)],
        order_headers=[order_header_row(1), order_header_row(2, 404, "2031-01-01")],
        order_lines=[order_line_row(1), order_line_row(2, 2, 2)],
        deliveries=[delivery_row(1, 2)],
    )
    warehouse = warehouse_from(odd_folder)
    source = open_tables(spark, folder)
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(loads, "fact_layout", stop)
        loads.load_star_schema(warehouse, source)
    assert warehouse.current_version() == 1

    loaded = loads.load_star_schema(warehouse, source)
    assert [loaded[name].count() for name in schemas.FACTS] == [1, 1, 0, 0] and loaded[
        "dates"
    ].count() == 731
    assert find_foreign_key_violations(loaded).isEmpty()
    (rejected_row,) = collect_records(loaded[loads.refused("order_lines")])
    assert (rejected_row["qty_cartons"], rejected_row["broken_columns"]) == (
        34,
        ["order_id", "product_id"],
    )


def test_audit_log_migration_is_idempotent_and_can_be_rolled_back(
    odd_folder, warehouse_from
):
    warehouse = warehouse_from(odd_folder)
    original_df = warehouse.snapshot()[audit_log.AUDIT_LOG_TABLE]
    old_columns, new_columns = (
        schema.names for schema in schemas.AUDIT_SCHEMAS.values()
    )

    migrated = audit_log.migrate(warehouse)
    assert migrated[audit_log.AUDIT_LOG_TABLE].columns == new_columns
    assert_same_rows(
        migrated[audit_log.AUDIT_LOG_TABLE], original_df.select(*new_columns)
    )
    assert audit_log.migrate(warehouse).version == migrated.version

    rolled_back_df = audit_log.roll_back(warehouse)[audit_log.AUDIT_LOG_TABLE]
    assert rolled_back_df.columns == old_columns
    assert_same_rows(
        rolled_back_df,
        original_df.withColumn("row_count", lit(None)).select(*old_columns),
    )
    assert (
        audit_log.migrate(warehouse)[audit_log.AUDIT_LOG_TABLE]
        .filter("model IS NOT NULL")
        .isEmpty()
    )
