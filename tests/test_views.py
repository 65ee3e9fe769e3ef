"""Test the SQL views and the reports built on them against hand-calculated values."""

import datetime as dt

from cratewise.plans import audit, logistics, sales
from tests.rows import (
    audit_record,
    customer_row,
    delivery_row,
    order_header_row,
    order_line_row,
    product_row,
    stored,
    supplier_row,
)

SINGLE_ORDER_TABLES = {
    "products": [product_row(1)],
    "customers": [customer_row(1)],
    "order_headers": [order_header_row(1)],
}


def texts(spark, sql: str) -> list[str]:
    return [" ".join(map(str, row)) for row in spark.sql(sql).collect()]


def test_line_margin_is_unit_margin_times_quantity(spark, folder_of):
    lines = [
        order_line_row(1, qty=10, price="63.76", cost="40.00"),
        order_line_row(2, qty=-34),
        order_line_row(3, product_id=404),
    ]
    sales.sales_margin_view(spark, folder_of(**SINGLE_ORDER_TABLES, order_lines=lines))
    assert texts(
        spark,
        "SELECT month_name, revenue, cost, margin FROM v_sales_margin ORDER BY order_line_id",
    ) == [
        "March 637.60 400.00 237.60",
        "March -1360.00 -1020.00 -340.00",
    ]


def test_on_time_flag_uses_unrounded_delay(spark, folder_of):
    delays = [dt.timedelta(seconds=seconds) for seconds in (12_600, 7200, 7201, -18)]
    deliveries = [
        delivery_row(delivery_id, late=delay)
        for delivery_id, delay in enumerate([*delays, None])
    ]
    logistics.delivery_performance_view(
        spark, folder_of(**SINGLE_ORDER_TABLES, deliveries=deliveries)
    )
    assert texts(
        spark,
        "SELECT delay_hours, on_time FROM v_delivery_performance ORDER BY delivery_id",
    ) == [
        "3.50 False",
        "2.00 True",
        "2.00 False",
        "-0.01 True",
        "None None",
    ]


def test_storage_cost_is_not_rounded(spark, folder_of):
    storage_rows = [
        stored(1, "2024-03-15"),
        stored(2, "2024-03-16", pallets="0.25", rate="3.25"),
    ]
    logistics.storage_cost_view(
        spark, folder_of(**SINGLE_ORDER_TABLES, storage_costs=storage_rows)
    )
    assert texts(spark, "SELECT daily_cost FROM v_storage_cost ORDER BY cost_date") == [
        "69.6000",
        "0.8125",
    ]


def test_audit_view_converts_to_local_time(spark, folder_of):
    audit.audit_view(
        spark, folder_of(query_audit=[audit_record(1, "2025-07-10 17:12", error="")])
    )
    assert texts(spark, "SELECT asked_local, failed FROM v_query_audit") == [
        "2025-07-11 01:12:00 True"
    ]


def test_measured_fanout_matches_actual_join(spark, small_folder):
    sales.sales_margin_view(spark, small_folder)
    logistics.storage_cost_view(spark, small_folder)
    joined_df = spark.table("v_sales_margin").join(
        spark.table("v_storage_cost"), ["product_name", "category"]
    )
    fanout_df = logistics.join_fanout(spark, small_folder)
    totals = fanout_df.selectExpr(
        "sum(pair_rows)", "sum(paired_margin)", "sum(paired_storage_cost)"
    ).first()
    assert tuple(totals) == tuple(
        joined_df.selectExpr("count(*)", "sum(margin)", "sum(daily_cost)").first()
    )


def collect_as_strings(df, *columns: str) -> list[str]:
    return sorted(" ".join(map(str, row)) for row in df.select(*columns).collect())


TWO_YEAR_TABLES = {
    "suppliers": [supplier_row(1), supplier_row(2)],
    "products": [product_row(1)],
    "customers": [customer_row(1), customer_row(2), customer_row(3)],
    "order_headers": [
        order_header_row(1, 3, "2024-03-15"),
        order_header_row(2, 2, "2025-02-01"),
        order_header_row(3, 1, "2025-03-31"),
    ],
    "order_lines": [
        order_line_row(1, 1, qty=1),
        order_line_row(2, 2, qty=2),
        order_line_row(3, 2, qty=4),
        order_line_row(4, 3, qty=1),
    ],
}


def test_sales_by_period_rolls_up_and_includes_prior_year_revenue(spark, folder_of):
    periods_df = sales.sales_by_period(spark, folder_of(**TWO_YEAR_TABLES)).filter(
        "year(period_start) = 2025"
    )
    columns = (
        "grain",
        "period_start",
        "order_count",
        "revenue",
        "margin_pct",
        "revenue_year_before",
    )
    assert collect_as_strings(periods_df, *columns) == [
        "month 2025-02-01 1 240.00 25.0 None",
        "month 2025-03-01 1 40.00 25.0 40.00",
        "quarter 2025-01-01 2 280.00 25.0 40.00",
        "year 2025-01-01 2 280.00 25.0 40.00",
    ]


def test_customers_are_ranked_by_revenue_then_id(spark, folder_of):
    ranking_df = sales.customer_concentration(spark, folder_of(**TWO_YEAR_TABLES))
    assert collect_as_strings(
        ranking_df, "rank", "customer_id", "margin", "running_revenue", "running_pct"
    ) == [
        "1 2 60.00 240.00 75.0",
        "2 1 10.00 280.00 87.5",
        "3 3 10.00 320.00 100.0",
    ]


def test_scorecard_does_not_double_count_sales_with_multiple_delivery_issues(
    spark, folder_of
):
    excursion_deliveries = [
        delivery_row(delivery_id, 2, temp_excursion=True) for delivery_id in (1, 2)
    ]
    other_deliveries = [
        delivery_row(3, 1, dt.timedelta(hours=3)),
        delivery_row(4, 3, None),
    ]
    folder = folder_of(
        **TWO_YEAR_TABLES,
        deliveries=excursion_deliveries + other_deliveries,
        storage_costs=[stored(1, "2024-03-01")],
    )
    scorecard_df = logistics.supplier_scorecard(spark, folder).drop("supplier_name")
    assert collect_as_strings(scorecard_df, "*") == [
        "1 1 320.00 80.00 69.6000 240.00 40.00",
        "2 0 0.00 0.00 0.0000 0.00 0.00",
    ]


def test_storage_streak_ends_at_gap_or_zero_stock_and_duplicate_dates_add_only_cost(
    spark, folder_of
):
    storage_rows = [
        stored(n, f"2024-03-{day:02}") for n, day in enumerate([1, 2, 2, 3, 5, 6, 8, 9])
    ]
    folder = folder_of(
        products=[product_row(1)],
        storage_costs=[*storage_rows, stored(20, "2024-03-07", pallets="0.00")],
    )
    assert collect_as_strings(logistics.stock_past_shelf_life(spark, folder), "*") == [
        "1 2024-03-01 2024-03-03 3 2 278.4000"
    ]
