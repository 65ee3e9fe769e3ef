"""Test query plans with broadcast joins disabled and a skewed key that holds a third of the rows."""

import re

import pytest
from pyspark.sql import DataFrame

from cratewise.operators import views
from cratewise.plans.definitions import build_sql
from cratewise.plans.listing import PLANS
from tests.comparison import assert_matches_sql
from tests.rows import export_row, read_rows, write_tables
from tests.sessions import NO_BROADCAST, configured

LARGE_SCALE_CONF = NO_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

_SKEWED_COLUMNS = {
    "order_lines": ("order_id", "product_id"),
    "order_headers": ("customer_id",),
    "deliveries": ("order_id",),
    "storage_costs": ("product_id",),
    "accounting_export": ("product",),
}


@pytest.fixture(scope="module")
def skewed_folder(spark, medium_folder, tmp_path_factory) -> str:
    tables = {
        name: read_rows(medium_folder, name)
        for name in ("suppliers", "products", "customers", *_SKEWED_COLUMNS)
    }
    for name, columns in _SKEWED_COLUMNS.items():
        for offset, column in enumerate(columns):
            for row in tables[name][offset::3]:
                row[column] = tables[name][0][column]
    valid_row = export_row("zz", 0, product=tables["products"][0]["product_name"])
    tables["accounting_export"] += [
        valid_row | {"source_row": n}
        for n in range(len(tables["accounting_export"]) // 2)
    ]
    staging_folder = write_tables(tmp_path_factory.mktemp("hot"), **tables)
    folder = tmp_path_factory.mktemp("split")
    for name in tables:
        spark.read.parquet(f"{staging_folder}/{name}.parquet").repartition(
            6
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(autouse=True)
def no_dimension_is_small(monkeypatch):
    monkeypatch.setattr(views, "SMALL_DIMENSION_BYTES", 0)


def get_plan_text(df: DataFrame, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "hot_joins"),
    [
        ("sales_margin_view", {"order_id", "customer_id", "product_id"}),
        ("sales_by_segment", {"order_id", "customer_id", "product_id"}),
        ("supplier_scorecard", {"order_id", "customer_id", "product_id"}),
        ("product_net_margin", {"order_id", "customer_id"}),
        ("delivery_kpis", {"order_id", "customer_id"}),
        ("order_totals", {"product_id"}),
        ("clean_export_rows", {"canon"}),
    ],
)
def test_hot_keys_use_skew_joins_and_results_match_sql(
    spark, skewed_folder, capsys, name, hot_joins
):
    with configured(spark, LARGE_SCALE_CONF):
        result_df = PLANS[name](spark, skewed_folder)
        assert_matches_sql(result_df, skewed_folder, build_sql(name))
    assert (
        set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_plan_text(result_df, capsys)))
        >= hot_joins
    )


@pytest.mark.parametrize(
    "name", ["import_orders", "upsert_orders", "append_with_new_keys"]
)
def test_loads_match_sql_when_export_is_skewed_to_one_order(spark, skewed_folder, name):
    with configured(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            PLANS[name](spark, skewed_folder), skewed_folder, build_sql(name)
        )


@pytest.mark.parametrize(
    "name",
    [
        "clean_export_rows",
        "check_export_files",
        "sales_margin_view",
        "product_day_stock",
        "join_fanout",
        "screen_sql",
    ],
)
def test_cleaning_and_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, small_folder, capsys, name
):
    with configured(spark, NO_BROADCAST):
        plan = get_plan_text(PLANS[name](spark, small_folder), capsys)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|Broadcast", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_folder, capsys):
    plan = get_plan_text(PLANS["sales_slice"](spark, small_folder), capsys, "formatted")
    pushed_filters, read_schema = (
        " ".join(re.findall(f"{label}: (.*)", plan))
        for label in ("PushedFilters", "ReadSchema")
    )
    assert all(
        value in pushed_filters
        for value in ("Wholesale", "South", "Citrus", "2024-01-01")
    )
    assert "embedding" not in read_schema and "customer_name" not in read_schema


def test_per_customer_sample_is_limited_before_shuffle(spark, small_folder, capsys):
    sample_df = PLANS["sample_products_per_customer"](spark, small_folder)
    assert re.search("WindowGroupLimit.*Partial", get_plan_text(sample_df, capsys))
