"""Revenue and margin reports."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    month,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    year,
)

from cratewise.calendars import month_start
from cratewise.functions.numbers import percent, total
from cratewise.functions.text import contains_ignoring_case
from cratewise.operators.ordering import number_rows, top_n
from cratewise.operators.relational import sum_counts, aggregate_with_subtotals
from cratewise.operators.views import line_amounts
from cratewise.sources.tables import Tables

# Theta sketches keep the 2^14 smallest hashes: exact up to that cardinality, about 0.8% error above it.
_SKETCH_BITS = 14


def _line_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        sum_counts("qty_cartons").alias("cartons"),
        total("revenue").alias("revenue"),
        total("margin").alias("margin"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up `aggregate_sales` measures to a coarser grain."""
    return [
        sum_counts("line_count").alias("line_count"),
        sum_counts("cartons").alias("cartons"),
        total("revenue").alias("revenue"),
        total("margin").alias("margin"),
    ]


def margin_pct() -> Column:
    """Return total margin as a percentage of total revenue. Averaging line percentages would overweight small lines."""
    return percent(col("margin"), col("revenue")).alias("margin_pct")


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate line count, cartons, revenue and margin by `keys`, or overall if no keys are given."""
    return sales.groupBy(*keys).agg(*_line_aggregates())


def rank_by_margin(
    sales: DataFrame, keys: tuple[str, ...] = ("channel", "category"), limit: int = 10
) -> DataFrame:
    """Return the top `limit` groups ranked by total margin."""
    margins = sales.groupBy(*keys).agg(total("margin").alias("margin"))
    return top_n(margins, [desc("margin"), *keys], limit)


def build_segment_cube(
    sales: DataFrame, keys: tuple[str, ...] = ("channel", "region", "category")
) -> DataFrame:
    """Compute totals for every subset of `keys`. Sales are pre-aggregated, so raw rows are never expanded."""
    grouping_sets = [
        subset
        for size in range(len(keys), 0, -1)
        for subset in combinations(keys, size)
    ]
    cost = total(col("revenue") - col("margin")).alias("cost")
    return aggregate_with_subtotals(
        aggregate_sales(sales, *keys), grouping_sets, *rollup_aggregates(), cost
    ).select(*keys, "line_count", "cartons", "revenue", "cost", "margin", margin_pct())


def _aggregate_order_lines(tables: Tables) -> DataFrame:
    """Aggregate lines per order before joining headers, so a large order cannot skew downstream joins."""
    # A distinct count on the join key itself would reuse the join's partitioning and leave a hot product
    # in a single task. Its bitwise complement has the same cardinality.
    product_count = count_distinct(bitwise_not("product_id"))
    line_totals = (
        tables["order_lines"]
        .join(tables["products"], "product_id", "left_semi")
        .withColumns(line_amounts())
        .groupBy("order_id")
        .agg(
            *_line_aggregates(),
            product_count.alias("product_count"),
            count_if(col("unit_price") < col("unit_cost")).alias("below_cost_lines"),
        )
    )
    headers = tables["order_headers"].filter(tables.calendar.covers("order_date"))
    return headers.select("order_id", "customer_id", "order_date").join(
        line_totals, "order_id"
    )


def order_totals(tables: Tables) -> DataFrame:
    """Compute revenue and margin for each order with at least one sales line."""
    measures = (
        "line_count",
        "product_count",
        "cartons",
        "revenue",
        "margin",
        "below_cost_lines",
    )
    orders = _aggregate_order_lines(tables).join(
        tables["customers"], "customer_id", "left_semi"
    )
    return orders.select("order_id", "customer_id", "order_date", *measures)


def compute_period_totals(orders: DataFrame) -> DataFrame:
    """Roll up `order_totals` by month, quarter and year, with prior-year revenue for each period.

    Each order has one date, so daily order counts are additive and no distinct count is needed.
    """
    daily_totals = orders.groupBy("order_date").agg(
        count("*").alias("order_count"), *rollup_aggregates()
    )
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("order_date", grain).alias("period_start")
        )
        for grain in ("month", "quarter", "year")
    ]
    prior_year_window = (
        Window.partitionBy("grain", month("period_start"))
        .orderBy(year("period_start"))
        .rangeBetween(-1, -1)
    )
    return (
        daily_totals.select(inline(array(*periods)), "*")
        .groupBy("grain", "period_start")
        .agg(F.sum("order_count").alias("order_count"), *rollup_aggregates())
        .select(
            "*",
            margin_pct(),
            F.max("revenue").over(prior_year_window).alias("revenue_year_before"),
        )
    )


def compute_customer_concentration(tables: Tables) -> DataFrame:
    """Rank customers by revenue and compute their cumulative share of total revenue."""
    customer_totals = (
        _aggregate_order_lines(tables)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            total("revenue").alias("revenue"),
            total("margin").alias("margin"),
        )
        .join(tables["customers"], "customer_id", "left_semi")
    )
    ranking = number_rows(
        customer_totals, [desc("revenue"), "customer_id"], amount="revenue"
    )
    return ranking.rows.select(
        "customer_id",
        col("position").alias("rank"),
        "order_count",
        "revenue",
        "margin",
        col("running").alias("running_revenue"),
        percent(col("running"), lit(ranking.total)).alias("running_pct"),
    )


def list_products_by_channel(
    sales: DataFrame, customers: DataFrame, condition: Column
) -> DataFrame:
    """For every channel, list the distinct product names in the sales that match `condition`.

    Sales are pre-aggregated to one row per channel and name, so list size is bounded by the catalogue size.
    """
    product_line_counts = (
        sales.filter(condition)
        .groupBy("channel", "product_name")
        .agg(count("*").alias("line_count"))
    )
    product_names = array_join(sort_array(collect_list("product_name")), ", ")
    return (
        product_line_counts.unionByName(
            customers.select("channel").distinct(), allowMissingColumns=True
        )
        .groupBy("channel")
        .agg(
            sum_counts("line_count").alias("line_count"),
            count("product_name").alias("name_count"),
            when(count("product_name") > 0, product_names).alias("product_names"),
        )
    )


def find_substring_matches(view: DataFrame, **search_terms: str) -> DataFrame:
    """Return the values in each given column that contain its search term (case-insensitive), with row counts."""
    matches = [
        struct(
            lit(field).alias("field"),
            when(contains_ignoring_case(field, term), col(field)).alias("value"),
        )
        for field, term in search_terms.items()
    ]
    return (
        view.select(inline(array(*matches)))
        .filter(col("value").isNotNull())
        .groupBy("field", "value")
        .agg(count("*").alias("row_count"))
    )


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customer and product counts by category and month, by category, and overall.

    Subtotals merge the monthly sketches. A merged theta sketch depends only on the set of values, so
    estimates are unaffected by duplicates or partitioning.
    """
    sketches = sales.groupBy("category", month_start("order_date")).agg(
        count("*").alias("line_count"),
        theta_sketch_agg("customer_id", _SKETCH_BITS).alias("customer"),
        theta_sketch_agg("product_id", _SKETCH_BITS).alias("product"),
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(
            f"{name}_estimate"
        )
        for name in ("customer", "product")
    ]
    grouping_sets = [("category", "month_start"), ("category",)]
    return aggregate_with_subtotals(
        sketches,
        grouping_sets,
        sum_counts("line_count").alias("line_count"),
        *estimates,
    )
