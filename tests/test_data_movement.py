"""Tests for broadcasts, shuffles and repeated joins in jobs. All rows, questions and model responses are synthetic."""

import json
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import struct, to_json

from cratewise.jobs import answers, imports, loads
from cratewise.operators import views
from cratewise.operators.quality import flag_broken_foreign_keys
from cratewise.plans import questions as plans
from cratewise.questions.governed import GovernedViews
from cratewise.questions.models import SQL_REPLAY_MODEL
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import open_tables
from tests.comparison import row_counts
from tests.rows import (
    customer_row,
    delivery_row,
    export_row,
    make_df,
    order_header_row,
    order_line_row,
    product_row,
    run,
    stored,
)
from tests.sessions import configured

STAR_SCHEMA_TABLES = {
    "products": [product_row(1, "Blood Orange")],
    "customers": [customer_row(1)],
    "order_headers": [order_header_row(1), order_header_row(2)],
    "order_lines": [order_line_row(1), order_line_row(2), order_line_row(3, 2)],
    "deliveries": [delivery_row(1)],
}


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    physical_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        physical_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return physical_plans


def test_large_parent_key_set_is_not_broadcast_despite_small_files(
    spark, tmp_path, written_plans
):
    spark.range(1_000_000).toDF("order_id").write.parquet(
        str(tmp_path / "order_headers.parquet")
    )
    deliveries_df = make_df(
        spark, "deliveries", [delivery_row(1, 999_999), delivery_row(2, 1_000_000)]
    )
    flagged_df = flag_broken_foreign_keys(
        deliveries_df, "deliveries", Tables.in_folder(spark, str(tmp_path))
    )
    flagged_df.write.parquet(str(tmp_path / "checked"))
    assert "Broadcast" not in written_plans[-1]
    assert row_counts(flagged_df.select("delivery_id", "broken_columns")) == {
        (1, ()): 1,
        (2, ("order_id",)): 1,
    }


def test_large_result_is_not_shuffled_per_question(
    spark, folder_of, warehouse_from, monkeypatch
):
    def summing_narrator(request):
        """Respond with the sum of the numbers in the prompt's data and the number in the question."""
        numbers = re.findall(
            r"(?m)^(?:Question: Question )?([0-9]+)", request["message"]
        )
        yield 200, json.dumps({"answer": str(sum(map(int, numbers)))})

    df_class = type(spark.range(0))
    shuffled_copy_counts = []
    original_repartition = df_class.repartition

    def repartition_spy(df, *args):
        shuffled_copy_counts.append(
            df.filter(to_json(struct("*")).contains("1234")).count()
        )
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    questions_df = make_df(
        spark,
        "question_runs",
        [run(n, "SELECT id AS n FROM range(2000)") for n in range(3)],
    )
    warehouse = warehouse_from(folder_of(**STAR_SCHEMA_TABLES))
    limits = answers.ExecutionLimits(page_rows=30)
    snapshot = answers.answer_questions(
        warehouse, questions_df, SQL_REPLAY_MODEL, summing_narrator, limits
    )
    actual_df = snapshot[answers.ANSWERS_TABLE].select("run_id", "narration")
    request_count = 67 + 3 + 1
    assert row_counts(actual_df) == {
        (n, str(sum(range(2000)) + n * request_count)): 1 for n in range(3)
    }
    assert sum(shuffled_copy_counts) == 1


@pytest.fixture
def asked_folder(folder_of) -> str:
    """Write tables with four distinct sales view queries. Only the first returns the correct margin of 1020."""
    runs = [
        run(
            n,
            f"SELECT sum(margin) + {n} AS m FROM v_sales_margin",
            eval_case="total_margin",
        )
        for n in range(4)
    ]
    return folder_of(**STAR_SCHEMA_TABLES, question_runs=runs)


def count_order_line_joins(physical_plans: list[str]) -> int:
    """Count order line joins by their scans. Only order_lines has both product_id and unit_price."""
    return len(
        re.findall(
            r"FileScan parquet \[\S*product_id#\S*unit_price#", "".join(physical_plans)
        )
    )


def test_stored_answer_rows_computes_sales_join_once(
    spark, asked_folder, written_plans
):
    cells_df = plans.stored_answer_rows(spark, asked_folder).select("cells")
    assert row_counts(cells_df) == {((f"{1020 + n}.0000",),): 1 for n in range(4)}
    assert count_order_line_joins(written_plans) == 1


def test_batch_prompt_reads_materialized_views(
    spark, asked_folder, written_plans, monkeypatch
):
    scanned_files = []
    original_live_prompt = answers.prompts.live_prompt

    def live_prompt_spy(view_dfs):
        scanned_files.extend(
            view_dfs[views.SALES_VIEW].inputFiles()
            + view_dfs[views.DELIVERIES_VIEW].inputFiles()
        )
        return original_live_prompt(view_dfs)

    monkeypatch.setattr(answers.prompts, "live_prompt", live_prompt_spy)
    audit_df = plans.append_audit_records(spark, asked_folder)
    assert row_counts(audit_df.select("id", "failed")) == {
        (n, False): 1 for n in range(1, 5)
    }
    assert scanned_files and not any(asked_folder in path for path in scanned_files)
    assert count_order_line_joins(written_plans) == 1


def test_evaluation_misses_computes_sales_join_once(spark, asked_folder, written_plans):
    misses_df = plans.evaluation_misses(spark, asked_folder).select("run_id", "target")
    assert row_counts(misses_df) == {(n, 1020): 1 for n in (1, 2, 3)}
    assert count_order_line_joins(written_plans) == 1


def test_governed_sql_computes_sales_join_once(spark, asked_folder, written_plans):
    result_df = plans.run_governed_sql(spark, asked_folder).select("row_text")
    assert row_counts(result_df) == {(f"{1020 + n}.00",): 1 for n in range(4)}
    assert count_order_line_joins(written_plans) == 1


def test_governed_sql_computes_sales_join_once_across_pages(
    spark, asked_folder, written_plans, monkeypatch
):
    monkeypatch.setattr("cratewise.questions.governed._STATEMENTS_PER_PAGE", 2)
    result_df = plans.run_governed_sql(spark, asked_folder).select("row_text")
    assert row_counts(result_df) == {(f"{1020 + n}.00",): 1 for n in range(4)}
    assert count_order_line_joins(written_plans) == 1


def test_materialized_views_match_lazy_views_and_hide_file_metadata(spark, odd_folder):
    governed_views = GovernedViews(open_tables(spark, odd_folder))

    def collect_views() -> list:
        view_dfs = (
            governed_views.query(f"SELECT * FROM {name}") for name in views.VIEW_COLUMNS
        )
        return [(df.dtypes, row_counts(df)) for df in view_dfs]

    expected = collect_views()
    with governed_views.sharing(views.VIEW_COLUMNS):
        assert collect_views() == expected
        with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
            governed_views.query("SELECT _metadata.file_path FROM v_sales_margin")
    assert collect_views() == expected


def test_evaluate_answers_computes_sales_join_once(spark, asked_folder, written_plans):
    pass_rates_df = plans.evaluate_answers(spark, asked_folder).select(
        "eval_case", "runs", "passed"
    )
    assert row_counts(pass_rates_df) == {("total_margin", 4, 1): 1, (None, 4, 1): 1}
    assert count_order_line_joins(written_plans) == 1


def test_evaluate_answers_computes_storage_join_once(spark, folder_of, written_plans):
    statements = [
        f"SELECT sum(daily_cost) + {n} AS paid FROM v_storage_cost" for n in range(3)
    ]
    runs = [
        run(n, statement, eval_case="storage_cost")
        for n, statement in enumerate(statements)
    ]
    folder = folder_of(
        **STAR_SCHEMA_TABLES,
        storage_costs=[stored(1, "2024-03-15")],
        question_runs=runs,
    )
    pass_rates_df = plans.evaluate_answers(spark, folder).select(
        "eval_case", "runs", "passed"
    )
    assert row_counts(pass_rates_df) == {("storage_cost", 3, 1): 1, (None, 3, 1): 1}
    assert (
        len(
            [
                plan
                for plan in written_plans
                if "Join" in plan and "pallets_stored#" in plan
            ]
        )
        == 1
    )


RESENT_EXPORT_ROWS = [
    export_row("a", 4, 100),
    export_row("a", 5, 101),
    export_row("b", 4, 101),
    export_row("b", 5, 102),
    export_row("c", 4, 103),
    export_row("d", 4, 103),
]


def test_small_name_lookup_is_broadcast_regardless_of_source_table_size(
    spark, folder_of, warehouse_from, written_plans
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        snapshot = imports.import_orders(
            warehouse_from(folder_of(**STAR_SCHEMA_TABLES)),
            make_df(spark, "accounting_export", RESENT_EXPORT_ROWS),
        )
    lines_df = snapshot["order_lines"].select(
        "order_line_id", "source_file", "order_id"
    )
    assert row_counts(lines_df) == dict.fromkeys(
        [(1, "a", 100), (3, "b", 101), (4, "b", 102), (6, "d", 103)], 1
    )
    assert not re.search(
        r"SortMergeJoin \[(canon#|order_id#\w+, source_file#.*Inner)",
        "".join(written_plans),
    )


def test_small_upsert_matches_order_lines_without_shuffle(
    spark, folder_of, warehouse_from, written_plans
):
    warehouse = warehouse_from(folder_of(**STAR_SCHEMA_TABLES))
    export_rows = [*RESENT_EXPORT_ROWS, export_row("e", 4, 2)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        snapshot = imports.upsert_orders(
            warehouse, make_df(spark, "accounting_export", export_rows)
        )
    expected = {
        (1, None): 2,
        (2, "e"): 1,
        (100, "a"): 1,
        (101, "b"): 1,
        (102, "b"): 1,
        (103, "d"): 1,
    }
    assert (
        row_counts(snapshot["order_lines"].select("order_id", "source_file"))
        == expected
    )
    assert not re.search("SortMergeJoin.*Left(Anti|Outer)", "".join(written_plans))


def test_reload_scans_staged_rows_roughly_once(
    spark, empty_folder, warehouse_from, monkeypatch
):
    df_class = type(spark.range(0))
    scanned_row_counts = []
    original_collect = df_class.collect

    def collect_spy(df):
        result = original_collect(df)
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = (
            leaves.apply(n)
            for n in range(leaves.size())
            if "parquet" in leaves.apply(n).nodeName()
        )
        scanned_row_counts.extend(
            scan.metrics().apply("numOutputRows").value() for scan in scans
        )
        return result

    template_df = make_df(spark, "order_headers", [order_header_row(0)]).drop(
        "order_id"
    )
    source = open_tables(spark, empty_folder).using(
        order_headers=spark.range(100_000).toDF("order_id").join(template_df)
    )
    warehouse = warehouse_from(empty_folder)
    loads.reload_facts(warehouse, source)
    monkeypatch.setattr(df_class, "collect", collect_spy)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert loads.reload_facts(warehouse, source).notes["next_order_id"] == 100_000
    assert 100_000 <= sum(scanned_row_counts) < 150_000
