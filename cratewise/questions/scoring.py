"""Compute ground-truth business metrics and score model answers against them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from cratewise.calendars import month_start
from cratewise.functions.numbers import ratio, percent_of_total
from cratewise.functions.parsing import parse_number
from cratewise.functions.text import contains_ignoring_case
from cratewise.functions.times import utc_date
from cratewise.operators.relational import aggregate_rows, most_frequent, union_all
from cratewise.operators.views import DELIVERIES_VIEW, SALES_VIEW, STORAGE_VIEW
from cratewise.questions.replies import extract_logged_statements

# Maximum absolute difference between an answer and the expected value.
TOLERANCE = 0.01

# One question per gold metric, for evaluating a model without a custom question table.
TEST_QUESTIONS = {
    "total_margin": "What margin have all sales earned together?",
    "orange_products": "Count the different products sold that have orange in their name.",
    "wholesale_revenue": "How much revenue has the Wholesale channel brought in?",
    "south_margin": "What margin have customers in the South earned us?",
    "ecommerce_products": "Count the different products that Ecommerce customers have bought.",
    "cartons": "Add up all cartons sold.",
    "on_time_pct": "In percent, how many of the deliveries that arrived were punctual?",
    "excursions": "Count the deliveries on which the load got too warm.",
    "central_delay_hours": "By how many hours are deliveries to the Central region late on average?",
    "storage_cost": "How much has storage cost altogether?",
}


def _amount_where(filter_col: str, value: str, amount_col: str) -> Column:
    return when(col(filter_col) == value, col(amount_col))


def gold_metrics(views: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the expected values for the ten test questions in a single pass over each view."""
    # Pre-aggregating by product name turns the two distinct counts into plain counts.
    sales_by_product = (
        views[SALES_VIEW]
        .groupBy("product_name")
        .agg(
            F.sum("margin").alias("margin"),
            F.sum("qty_cartons").alias("cartons"),
            F.sum(_amount_where("channel", "Wholesale", "revenue")).alias("wholesale"),
            F.sum(_amount_where("region", "South", "margin")).alias("south"),
            F.max(col("channel") == "Ecommerce").alias("online"),
        )
    )
    sales_metrics = {
        "total_margin": F.sum("margin"),
        "orange_products": count_if(contains_ignoring_case("product_name", "orange")),
        "wholesale_revenue": F.sum("wholesale"),
        "south_margin": F.sum("south"),
        "ecommerce_products": count_if("online"),
        "cartons": F.sum("cartons"),
    }
    central_delay = _amount_where("region", "Central", "delay_hours")
    delivery_metrics = {
        "on_time_pct": percent_of_total(count_if("on_time"), count("on_time")),
        "excursions": count_if("temp_excursion"),
        "central_delay_hours": ratio(F.sum(central_delay), count(central_delay), 2),
    }
    storage_metrics = {"storage_cost": F.sum("daily_cost")}
    return union_all(
        aggregate_rows(
            df,
            (
                {"metric": lit(name), "value": value.cast("decimal(38,2)")}
                for name, value in metrics.items()
            ),
        )
        for df, metrics in (
            (sales_by_product, sales_metrics),
            (views[DELIVERIES_VIEW], delivery_metrics),
            (views[STORAGE_VIEW], storage_metrics),
        )
    )


def is_within_tolerance(
    actual: Column, expected: Column, tolerance: float = TOLERANCE
) -> Column:
    """Return whether `actual` is within `tolerance` of `expected`, compared as doubles. False if either is null."""
    return coalesce(F.abs(actual - expected.cast("double")) <= tolerance, lit(False))


def compute_pass_rates(
    runs: DataFrame, group_cols: list[str], case_cols: list[str]
) -> DataFrame:
    """Compute the pass rate from `hit` per group and test case, plus a subtotal row per group with a null case."""
    return (
        runs.groupingSets([group_cols + case_cols, group_cols], *group_cols, *case_cols)
        .agg(count("*").alias("runs"), count_if("hit").alias("passed"))
        .withColumn("pass_pct", percent_of_total(col("passed"), col("runs")))
    )


def score_recorded_answers(runs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Score recorded test runs against the value expected at the time, by model, UTC month and test case."""
    first_cell = get(get("shown_rows", 0), 0)
    is_correct = is_within_tolerance(
        parse_number(first_cell), col("expected"), tolerance
    )
    scored = (
        runs.filter(col("eval_case").isNotNull())
        .select(
            "run_id",
            "model",
            month_start(utc_date("asked_at")),
            "eval_case",
            is_correct.alias("hit"),
        )
        .distinct()
    )
    return compute_pass_rates(scored, ["model", "month_start"], ["eval_case"])


def compute_statement_stability(runs: DataFrame) -> DataFrame:
    """Compute how often each model generates its most frequent statement for each test question."""
    return (
        extract_logged_statements(
            runs.filter(col("eval_case").isNotNull()), "run_id", "model", "eval_case"
        )
        .groupBy("model", "eval_case", "statement")
        .agg(count("*").alias("times"))
        .groupBy("model", "eval_case")
        .agg(
            F.sum("times").alias("runs"),
            count("*").alias("statement_count"),
            most_frequent("statement", "times").alias("usual_statement"),
            percent_of_total(F.max("times"), F.sum("times")).alias("usual_pct"),
        )
    )
