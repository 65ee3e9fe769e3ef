"""CLI tests, run in process against a fresh warehouse."""

import pytest

from cratewise import schemas
from cratewise.cli import main
from cratewise.operators.orders import get_imported_lines
from cratewise.plans.definitions import build_sql
from cratewise.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, row_counts


@pytest.fixture
def warehouse(spark, tmp_path, odd_folder) -> Warehouse:
    assert (
        main(["adopt", str(tmp_path / "warehouse"), odd_folder, *schemas.TABLES]) == 0
    )
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_import_orders_and_verify_load_report(spark, warehouse, odd_folder, tmp_path):
    assert (
        main(
            ["import-orders", warehouse.root, f"{odd_folder}/accounting_export.parquet"]
        )
        == 0
    )
    assert_matches_sql(
        get_imported_lines(warehouse.snapshot()), odd_folder, build_sql("import_orders")
    )
    assert (
        main(
            [
                "report",
                warehouse.root,
                "verify_load",
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().imported_orders == 3


def test_failure_is_logged_and_exits_non_zero(warehouse, tmp_path, caplog):
    assert main(["import-orders", warehouse.root, str(tmp_path / "missing")]) == 1
    assert "import-orders failed" in caplog.text and warehouse.current_version() == 1


def test_dimensions_load_from_csv_feeds(warehouse, tmp_path):
    feeds = {
        "suppliers": "supplier_id,supplier_name,country\n10,Late,Peru\n9,Early,Chile\n",
        "products": "product_id,product_name,category,supplier_name,shelf_life_days,default_unit_cost,"
        'default_unit_price\n3,"Fig, ""black""",Tropical,Late,5,1.5,2\n',
        "customers": "customer_id,customer_name,channel,region\n1,Shop,Wholesale,North\n",
    }
    for name, csv_text in feeds.items():
        (tmp_path / f"{name}.csv").write_text(csv_text)
    assert (
        main(
            [
                "load-dimensions",
                warehouse.root,
                *(str(tmp_path / f"{name}.csv") for name in feeds),
            ]
        )
        == 0
    )
    products_df = warehouse.snapshot()["products"].select(
        "product_id", "product_name", "supplier_id"
    )
    assert list(row_counts(products_df)) == [(1, 'Fig, "black"', 2)]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("upsert-orders {tables}/accounting_export.parquet", "merge_actions"),
        ("append-orders {tables}/accounting_export.parquet", "file_verdicts"),
        ("reload-facts {tables}", "deliveries"),
        ("load-calendar --calendar 2026-01-01/2026-01-02", "dates"),
        ("refresh-sales --since 2025-10-01", "monthly_sales"),
        ("export-workbooks --messy", "workbook_list"),
        ("normalize-embeddings", "embedding_repairs"),
        ("cluster-products --clusters 2", "cluster_centres"),
        ("answer {tables}/question_runs.parquet --statement-seconds 60", "answers"),
        ("evaluate {tables}/question_runs.parquet", "evaluation"),
        ("load-star-schema {tables}", "refused_order_lines"),
        (
            "append-logistics {tables}/deliveries.parquet {tables}/storage_costs.parquet",
            "quarantined_deliveries",
        ),
        ("embed-products --encoder spelling --missing", "newly_embedded"),
        ("compact query_audit", "query_audit"),
        ("migrate-audit", "query_audit"),
        ("score-breach-risk 2025-01-01", "breach_scores"),
        ("predict-delays 2025-01-01", "delay_scores"),
        ("forecast-demand 2025-11-01 --days 7", "demand_forecast"),
    ],
)
def test_command_publishes_output_table(warehouse, odd_folder, command, table):
    stored_before = warehouse.snapshot().stored.get(table)
    subcommand, *args = command.format(tables=odd_folder).split()
    assert main([subcommand, warehouse.root, *args]) == 0
    assert (
        warehouse.snapshot().stored[table] != stored_before
        and not warehouse.snapshot()[table].isEmpty()
    )


def test_products_are_embedded_indexed_and_searched(warehouse, odd_folder, capsys):
    assert main(["embed-products", warehouse.root, "--encoder", "spelling"]) == 0
    assert main(["build-index", warehouse.root]) == 0
    for search_args in (
        [f"{odd_folder}/product_searches.parquet"],
        ["--text", "bitter orange", "--indexed"],
    ):
        assert (
            main(
                [
                    "search",
                    warehouse.root,
                    *search_args,
                    "--encoder",
                    "spelling",
                    "--results",
                    "1",
                ]
            )
            == 0
        )
        assert "ORANGE, Bitter" in capsys.readouterr().out


def test_answer_and_evaluate_use_live_model_endpoint(
    warehouse, odd_folder, monkeypatch, capsys
):
    def fake_endpoint(request):
        # Return a synthetic response instead of calling the real endpoint.
        yield 200, '{"sql": "SELECT count_if(temp_excursion) AS n FROM v_delivery_performance", "answer": "Three."}'

    monkeypatch.setattr("cratewise.cli.ChatEndpoint", lambda *_: fake_endpoint)
    endpoint_args = ["--url", "https://model.invalid", "--model", "large"]
    for question in ("First?", "Second?"):
        assert main(["answer", warehouse.root, "--ask", question, *endpoint_args]) == 0
    assert main(["show-answer", warehouse.root, "1"]) == 0
    output = capsys.readouterr().out
    assert [
        output.count(part)
        for part in ("question: First?", "narration: Three.", "|n  |", "|3  |")
    ] == [2, 3, 3, 3]
    assert main(["evaluate", warehouse.root, *endpoint_args]) == 0

    snapshot = warehouse.snapshot()
    answers_df = snapshot["answers"].select("run_id", "question", "figure", "narration")
    assert set(row_counts(answers_df)) == {
        (1, "First?", "3", "Three."),
        (2, "Second?", "3", "Three."),
    }
    total_row = snapshot["evaluation"].filter("eval_case IS NULL").first()
    assert (total_row.runs, total_row.passed) == (30, 3)

    assert (
        main(
            [
                "evaluate",
                warehouse.root,
                f"{odd_folder}/question_runs.parquet",
                *endpoint_args[:-1],
                "newcomer",
            ]
        )
        == 0
    )
    assert {row.model for row in warehouse.snapshot()["evaluation"].collect()} == {
        "newcomer"
    }


def test_stream_processes_available_input_files(warehouse, tmp_path, capsys):
    warehouse.snapshot()["storage_costs"].repartition(2).write.parquet(
        str(tmp_path / "inbox" / "storage_costs")
    )
    assert (
        main(
            [
                "stream",
                warehouse.root,
                "stock-levels",
                str(tmp_path / "inbox"),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert main(["show", warehouse.root, "stock_levels"]) == 0
    assert "99999999.99" in capsys.readouterr().out
