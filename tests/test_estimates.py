"""Validate estimates and profiles against exact results, and predictions against holdout data."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cratewise.jobs import predictions
from cratewise.operators import sales, views
from cratewise.plans.definitions import build_sql
from cratewise.plans.listing import PLANS
from cratewise.plans.predictions import TRAINING_CUTOFF
from cratewise.prediction import shipments
from cratewise.sources.warehouse import open_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    row_counts,
)
from tests.rows import (
    customer_row,
    delivery_row,
    order_header_row,
    instant,
    order_line_row,
    product_row,
    read_rows,
    collect_records,
)
from tests.sessions import NO_COALESCE, configured

FORECAST_START = dt.date(2025, 12, 4)
LATER_DELIVERY_TIMES = {
    "dispatched_at": instant("2025-07-01 00:00"),
    "planned_eta": instant("2025-07-01 09:00"),
}


@pytest.mark.parametrize("tables", ["large_folder", "odd_folder"])
def test_approximate_percentiles_are_within_rank_tolerance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    delays = defaultdict(list)
    delays_sql = f"{build_sql('delivery_performance_view')} WHERE delay_hours IS NOT NULL ORDER BY delay_hours"
    for row in (
        query_duckdb(folder, delays_sql).select(["route", "delay_hours"]).to_pylist()
    ):
        delays[row["route"]].append(row["delay_hours"])
        delays[None].append(row["delay_hours"])

    actual = collect_records(PLANS["delay_percentiles"](spark, folder))
    assert {row["route"]: row["timed_count"] for row in actual} == {
        route: len(group) for route, group in delays.items()
    }
    for row in actual:
        group = delays[row["route"]]
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_hours"]
            tolerance = 0.001 * len(group) + 1
            min_rank = bisect_left(group, value) + 1
            max_rank = bisect_right(group, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(group)
                <= max_rank + tolerance
            )


def test_grand_totals_are_returned_for_empty_input(spark, empty_folder):
    assert list(row_counts(PLANS["delay_percentiles"](spark, empty_folder))) == [
        (None, 0, None, None, None)
    ]
    assert list(row_counts(PLANS["distinct_buyers_estimate"](spark, empty_folder))) == [
        (None, None, 0, 0, 0)
    ]


@pytest.mark.parametrize("tables", ["large_folder", "odd_folder"])
def test_buyer_estimates_are_exact_for_small_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(
        PLANS["distinct_buyers_estimate"](spark, folder),
        folder,
        build_sql("exact_buyer_counts"),
    )


def test_large_buyer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(240_000).selectExpr(
        "id AS customer_id",
        "id DIV 4 AS product_id",
        "'Pome' AS category",
        "make_date(2024, id % 2 + 1, 1) AS order_date",
    )
    estimates_df = sales.estimate_distinct_buyers(sales_df)
    for row in collect_records(estimates_df):
        assert (row["customer_estimate"], row["product_estimate"]) == pytest.approx(
            (row["line_count"], 60_000), 0.03
        )
    with_duplicates_df = sales.estimate_distinct_buyers(
        sales_df.union(sales_df.filter("customer_id % 3 = 0")).repartition(3)
    )
    assert_same_rows(
        with_duplicates_df.drop("line_count"), estimates_df.drop("line_count")
    )


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder", "empty_folder"])
def test_column_profiles_match_brute_force(spark, request, tables):
    def format_value(value: object) -> str | None:
        if isinstance(value, dt.datetime):
            return f"{value:%Y-%m-%d %H:%M:%S.%f}"
        return (
            None
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    folder = request.getfixturevalue(tables)
    profiles = collect_records(PLANS["column_profile"](spark, folder))
    assert len(profiles) == 42
    for table, column, data_type, *actual in (row.values() for row in profiles):
        rows = read_rows(folder, table)
        values = [row[column] for row in rows if row[column] is not None]
        orderable = [] if data_type == "array<float>" else values
        assert actual == [
            len(rows),
            len(values),
            format_value(min(orderable, default=None)),
            format_value(max(orderable, default=None)),
        ]


def test_breach_model_beats_route_rate_baseline_on_holdout(
    large_folder, warehouse_from
):
    snapshot = predictions.score_breach_risk(
        warehouse_from(large_folder), TRAINING_CUTOFF
    )
    scores = collect_records(snapshot[predictions.BREACH_SCORES])
    metrics = snapshot.notes["error:breach_scores"]
    losses = [
        -math.log(abs(1 - row["temp_excursion"] - row["breach_probability"]))
        for row in scores
    ]
    assert sum(losses) / len(losses) == pytest.approx(metrics["model_error"])
    assert metrics["model_error"] < metrics["baseline_error"]

    stored_model = predictions.read_model(snapshot, predictions.BREACH_MODEL)
    _, holdout_df = shipments.split(snapshot["deliveries"], TRAINING_CUTOFF)
    assert_same_rows(
        shipments.score_breaches(stored_model, holdout_df),
        snapshot[predictions.BREACH_SCORES],
    )


@pytest.mark.parametrize("tables", ["medium_folder", "large_folder"])
def test_delay_model_beats_route_mean_baseline_on_holdout(
    request, warehouse_from, tables
):
    snapshot = predictions.predict_delays(
        warehouse_from(request.getfixturevalue(tables)), TRAINING_CUTOFF
    )
    scores = collect_records(snapshot[predictions.DELAY_SCORES].dropna())
    metrics = snapshot.notes["error:delay_scores"]
    errors = [abs(float(row["delay_hours"]) - row["predicted_hours"]) for row in scores]
    assert sum(errors) / len(errors) == pytest.approx(metrics["model_error"])
    assert metrics["model_error"] < metrics["baseline_error"]


@pytest.mark.parametrize(
    ("plan", "outcome"),
    [("breach_risk_model", "temp_excursion"), ("delivery_delay_model", "delay_hours")],
)
def test_post_cutoff_outcomes_do_not_leak_into_scores(
    spark, small_folder, folder_of, plan, outcome
):
    def perturb_outcomes(row: dict) -> dict:
        if row["dispatched_at"] and row["dispatched_at"] >= TRAINING_CUTOFF:
            return row | {
                "temp_excursion": not row["temp_excursion"],
                "delivered_at": instant("2024-01-01"),
            }
        return row

    perturbed_folder = folder_of(
        deliveries=[
            perturb_outcomes(row)
            for row in reversed(read_rows(small_folder, "deliveries"))
        ]
    )
    assert_same_rows(
        *(
            PLANS[plan](spark, folder).drop(outcome)
            for folder in (small_folder, perturbed_folder)
        )
    )


@pytest.mark.parametrize("fit", [shipments.fit_breach_model, shipments.fit_delay_model])
def test_model_fit_is_identical_regardless_of_partitioning(spark, medium_folder, fit):
    train_df, _ = shipments.split(
        open_tables(spark, medium_folder)["deliveries"], TRAINING_CUTOFF
    )
    with configured(spark, NO_COALESCE):
        repartitioned_model = fit(train_df.repartition(5))
    assert repartitioned_model == fit(train_df)


def test_scores_with_empty_and_single_class_training_data(spark, folder_of):
    holdout_row = delivery_row(9, route="New", **LATER_DELIVERY_TIMES)
    no_history_folder = folder_of(deliveries=[holdout_row])
    single_class_folder = folder_of(
        deliveries=[holdout_row, delivery_row(1), delivery_row(2)]
    )
    assert (
        PLANS["breach_risk_model"](spark, no_history_folder).first().breach_probability
        == 0.5
    )
    assert (
        0
        < PLANS["breach_risk_model"](spark, single_class_folder)
        .first()
        .breach_probability
        < 0.5
    )
    for folder in (no_history_folder, single_class_folder):
        assert PLANS["delivery_delay_model"](spark, folder).first().predicted_hours == 0


def test_forecast_beats_seasonal_naive_baseline(large_folder, warehouse_from):
    snapshot = predictions.forecast_demand(warehouse_from(large_folder), FORECAST_START)
    daily_sales_df = sales.aggregate_sales(
        views.sales(snapshot), "category", "order_date"
    )
    cartons_sold = defaultdict(
        int,
        {
            (row.category, row.order_date): row.cartons
            for row in daily_sales_df.collect()
        },
    )
    forecasts = collect_records(snapshot[predictions.DEMAND_FORECAST_TABLE])

    assert len(forecasts) == 28 * len(
        {category for category, day in cartons_sold if day < FORECAST_START}
    )
    for row in forecasts:
        baseline_date = FORECAST_START + dt.timedelta(
            (row["forecast_date"] - FORECAST_START).days % 7 - 7
        )
        assert (
            row["actual_cartons"] == cartons_sold[row["category"], row["forecast_date"]]
        )
        assert row["baseline_cartons"] == max(
            0, cartons_sold[row["category"], baseline_date]
        )
    metrics = snapshot.notes["error:demand_forecast"]
    assert metrics["model_error"] < 0.9 * metrics["baseline_error"]


def test_forecast_continues_weekly_pattern_and_ignores_post_cutoff_sales(
    spark, folder_of
):
    mondays = [dt.date(2025, 11, 17) + dt.timedelta(weeks=n) for n in range(5)]
    folder = folder_of(
        products=[
            product_row(1),
            product_row(2, category="Too new"),
            product_row(3, category="Returned"),
        ],
        customers=[customer_row(1)],
        order_headers=[
            order_header_row(n, day=str(day)) for n, day in enumerate(mondays)
        ],
        order_lines=[
            *(order_line_row(n, n, qty=10 if n < 3 else 999) for n in range(5)),
            order_line_row(8, 4, 2),
            order_line_row(9, 2, 3, -4),
        ],
    )
    forecasts = collect_records(PLANS["demand_forecast"](spark, folder))
    assert len(forecasts) == 56 and max(
        row["forecast_date"] for row in forecasts
    ) == dt.date(2025, 12, 31)
    for row in forecasts:
        is_citrus_monday = (
            row["category"] == "Citrus" and row["forecast_date"].weekday() == 0
        )
        assert row["forecast_cartons"] == pytest.approx(10 if is_citrus_monday else 0)
