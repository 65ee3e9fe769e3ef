"""Tests that run every plan against typical, edge-case and empty tables."""

import pytest

from cratewise.jobs import imports, loads
from cratewise.plans.definitions import has_sql, build_sql
from cratewise.plans.listing import PLANS
from cratewise.sources.warehouse import Warehouse, open_tables
from tests.comparison import assert_matches_sql

PLANS_WITH_SQL = [name for name in PLANS if has_sql(name)]
PLANS_WITHOUT_SQL = [name for name in PLANS if not has_sql(name)]
STAR_SCHEMA_REPORTS = [
    *(
        name
        for name, plan in PLANS.items()
        if plan.__module__.endswith(("sales", "logistics", "sampling"))
    ),
    *(
        "verify_load",
        "check_unique_keys",
        "check_foreign_keys",
        "reconcile_views",
        "table_row_counts",
        "gold_metrics",
    ),
]


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder", "empty_folder"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(PLANS[name](spark, folder), folder, build_sql(name))


@pytest.fixture(scope="module")
def loaded_warehouse(spark, small_folder, tmp_path_factory) -> str:
    """Return the root of a warehouse populated by the load jobs, so its tables include the extra lineage columns."""
    tables = open_tables(spark, small_folder)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    products_df = (
        tables["products"].join(tables["suppliers"], "supplier_id").drop("supplier_id")
    )
    loads.load_dimensions(
        warehouse, tables["suppliers"], products_df, tables["customers"]
    )
    loads.reload_facts(warehouse, tables)
    imports.append_with_new_keys(warehouse, tables["accounting_export"])
    return warehouse.root


@pytest.mark.parametrize("name", STAR_SCHEMA_REPORTS)
def test_report_runs_on_published_warehouse(
    spark, loaded_warehouse, empty_folder, name
):
    assert (
        PLANS[name](spark, loaded_warehouse).toArrow().column_names
        == PLANS[name](spark, empty_folder).columns
    )


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_handles_edge_case_and_empty_tables(spark, odd_folder, empty_folder, name):
    edge_case_result, empty_result = (
        PLANS[name](spark, folder).toArrow() for folder in (odd_folder, empty_folder)
    )
    assert edge_case_result.schema.names == empty_result.schema.names
    assert edge_case_result.schema.types == empty_result.schema.types
    assert empty_result.num_rows <= edge_case_result.num_rows
