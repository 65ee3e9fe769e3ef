"""Test that samples follow the expected distributions and are independent of row order and partitioning."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cratewise.functions.parsing import canonical_name, parse_date, parse_money
from cratewise.operators import orders, sampling
from cratewise.plans import sampling as plans
from cratewise.sources.warehouse import open_tables
from tests.comparison import assert_same_rows
from tests.rows import read_rows, collect_records
from tests.sessions import NO_BROADCAST, NO_COALESCE, configured


def assert_count_close(count: int, expected: float) -> None:
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 3


@pytest.mark.parametrize(
    "plan",
    [
        plans.weighted_sample,
        plans.sample_products_per_customer,
        plans.stratified_delivery_flags,
        plans.blank_quantities,
        plans.inject_format_defects,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, small_folder, folder_of, plan
):
    table_names = (
        "customers",
        "products",
        "order_headers",
        "order_lines",
        "deliveries",
    )
    reversed_folder = folder_of(
        **{name: read_rows(small_folder, name)[::-1] for name in table_names}
    )
    expected = plan(spark, small_folder).toArrow()
    with configured(spark, NO_BROADCAST | NO_COALESCE):
        assert_same_rows(plan(spark, reversed_folder), expected)


def test_customers_and_days_are_sampled_by_weight(spark, large_folder):
    customer_ids = {row["customer_id"] for row in read_rows(large_folder, "customers")}
    headers = read_rows(large_folder, "order_headers")
    weights = Counter(
        row["customer_id"] for row in headers if row["customer_id"] in customer_ids
    )
    samples = collect_records(plans.weighted_sample(spark, large_folder))
    customer_counts, day_counts = (
        Counter(row[column] for row in samples)
        for column in ("customer_id", "sample_date")
    )

    assert sorted(row["draw_no"] for row in samples) == list(
        range(1, weights.total() + 1)
    )
    assert customer_counts.keys() <= weights.keys() and len(day_counts) == 731
    for customer_id, weight in weights.items():
        assert_count_close(customer_counts[customer_id], weight)
    samples_per_weight = len(samples) / (523 + 208 * 0.4)
    for day, count in day_counts.items():
        assert_count_close(
            count, samples_per_weight * (0.4 if day.weekday() >= 5 else 1)
        )
    assert_count_close(
        sum(count for day, count in day_counts.items() if day.weekday() >= 5),
        samples_per_weight * 208 * 0.4,
    )


def test_ordered_products_are_sampled_uniformly(spark, large_folder):
    customer_by_order = {
        row["order_id"]: row["customer_id"]
        for row in read_rows(large_folder, "order_headers")
    }
    candidates = defaultdict(set)
    samples = defaultdict(dict)
    for row in read_rows(large_folder, "order_lines"):
        if row["order_id"] in customer_by_order:
            candidates[customer_by_order[row["order_id"]]].add(row["product_id"])
    for row in collect_records(plans.sample_products_per_customer(spark, large_folder)):
        samples[row["customer_id"]][row["product_id"]] = row["pick_no"]
        assert row["candidate_count"] == len(candidates[row["customer_id"]])

    for customer_id, product_ids in candidates.items():
        assert samples[customer_id].keys() <= product_ids
        assert sorted(samples[customer_id].values()) == [1, 2, 3, 4][: len(product_ids)]
    assert_count_close(
        sum(
            min(product_ids) in samples[customer_id]
            for customer_id, product_ids in candidates.items()
        ),
        sum(min(1, 4 / len(product_ids)) for product_ids in candidates.values()),
    )


def test_deliveries_are_flagged_at_regional_rates(spark, large_folder):
    flags_df = plans.stratified_delivery_flags(spark, large_folder)
    region_stats = (
        flags_df.groupBy("region", "rate")
        .agg(F.count("*"), count_if("flagged"))
        .collect()
    )
    assert {region: float(rate) for region, rate, *_ in region_stats} == {
        "North": 0.04,
        "Central": 0.07,
        "South": 0.12,
    }
    for _, rate, delivery_count, flagged_count in region_stats:
        assert_count_close(flagged_count, delivery_count * float(rate))


def test_injected_nulls_have_exact_count_and_uniform_distribution(spark, large_folder):
    lines = sorted(
        collect_records(plans.blank_quantities(spark, large_folder)),
        key=lambda row: row["order_line_id"],
    )
    null_counts = Counter(
        10 * n // len(lines)
        for n, row in enumerate(lines)
        if row["qty_cartons"] is None
    )
    assert (
        len(lines) == len(read_rows(large_folder, "order_lines"))
        and null_counts.total() == 3 * len(lines) // 100
    )
    assert all(row["qty_cartons"] in (None, row["original_qty"]) for row in lines)
    for decile in range(10):
        assert_count_close(null_counts[decile], null_counts.total() / 10)


@pytest.mark.parametrize(
    ("share", "blanks"), [("0", 0), ("3/100", 0), ("1/3", 11), ("1", 33)]
)
def test_nullify_exact_fraction_supports_any_fraction(spark, share, blanks):
    df = sampling.nullify_exact_fraction(
        spark.range(33).withColumn("value", lit(1)), "id", "value", Fraction(share)
    )
    assert tuple(df.agg(F.count("*"), F.count("value")).first()) == (33, 33 - blanks)


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_cleaning_reverses_injected_format_defects(spark, request, tables):
    clean_df = orders.flatten(open_tables(spark, request.getfixturevalue(tables)))
    canonical_cols = {"product": canonical_name(col("product"))}
    parsed_cols = {
        "order_date": parse_date(col("order_date")),
        "unit_price": parse_money(col("unit_price")),
    }
    assert_same_rows(
        sampling.with_format_defects(clean_df).withColumns(
            parsed_cols | canonical_cols
        ),
        clean_df.withColumns(canonical_cols),
    )


def test_defect_formats_are_sampled_independently_at_expected_rates(
    spark, medium_folder
):
    def detect_formats(row: dict) -> tuple:
        name = row["product"]
        return (
            re.search("[-/,]", row["order_date"])[0],
            (
                "lower"
                if name.islower()
                else (
                    "upper"
                    if name.isupper()
                    else "turned" if " - " in name else "plain"
                )
            ),
            bool(re.fullmatch(r"RM -?\d{1,3}(,\d{3})*\.\d\d", row["unit_price"])),
        )

    format_counts = Counter(
        map(
            detect_formats,
            collect_records(plans.inject_format_defects(spark, medium_folder)),
        )
    )
    assert len(format_counts) == 24
    for (*_, is_currency), count in format_counts.items():
        assert_count_close(
            count, format_counts.total() / 12 * (0.7 if is_currency else 0.3)
        )
