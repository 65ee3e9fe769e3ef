"""Tests for the question-answering service. All questions, SQL statements and model replies are synthetic."""

import io
import json
import re
import urllib.error
import urllib.request
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from cratewise import schemas
from cratewise.jobs import answers, audit_log
from cratewise.operators import views
from cratewise.plans import audit as audit_plans
from cratewise.plans import questions as plans
from cratewise.plans.definitions import build_sql
from cratewise.questions import prompts
from cratewise.questions.governed import AccessDenied, GovernedViews
from cratewise.questions.models import SQL_REPLAY_MODEL, ChatEndpoint, plain_narrator
from cratewise.questions.replies import request_sql, replay_recorded_statements
from cratewise.questions.results import list_result_rows, get_rows_by_statement
from cratewise.sources.warehouse import open_tables
from tests.comparison import assert_same_rows, query_duckdb, row_counts
from tests.rows import (
    audit_record,
    customer_row,
    delivery_row,
    make_df,
    order_header_row,
    order_line_row,
    product_row,
    collect_records,
    run,
    stored,
)

STAR_SCHEMA_TABLES = {
    "products": [
        product_row(1, "Blood Orange"),
        product_row(2, "Fig", "Tropical", brand="O'Hara"),
    ],
    "customers": [customer_row(1)],
    "order_headers": [order_header_row(1), order_header_row(2)],
    "order_lines": [order_line_row(1), order_line_row(2, 1, 2), order_line_row(3, 2)],
    "deliveries": [delivery_row(1), delivery_row(2, 2)],
    "storage_costs": [stored(1, "2024-03-01"), stored(2, "2024-03-15")],
}
TOTAL_MARGIN_SQL = "SELECT sum(margin) AS total FROM v_sales_margin"
LISTING_SQL = (
    "SELECT order_line_id, brand AS order_line_id FROM v_sales_margin ORDER BY 1 DESC;"
)


def make_echo_handler(field: str):
    return lambda request: [(200, json.dumps({request["reply_key"]: request[field]}))]


@pytest.fixture
def star(folder_of) -> str:
    return folder_of(**STAR_SCHEMA_TABLES)


@pytest.fixture
def governed(spark, star) -> GovernedViews:
    return GovernedViews(open_tables(spark, star))


def make_statements_df(spark, *statements: str):
    return spark.createDataFrame(
        [(statement,) for statement in statements], "statement string"
    )


def test_access_is_restricted_to_governed_views(spark, star, governed):
    audit_plans.audit_view(spark, star)
    spark.range(1).createOrReplaceTempView("order_lines")
    spark.range(1).createOrReplaceGlobalTempView("v_sales_margin")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS payroll USING parquet LOCATION '{star}/customers.parquet'"
    )
    for statement in (
        "SELECT * FROM order_lines",
        "SELECT * FROM v_query_audit",
        "SELECT * FROM payroll AS v_sales_margin",
        "SELECT * FROM IDENTIFIER('pay' || 'roll')",
        "SELECT (SELECT count(*) FROM global_temp.v_sales_margin) AS n",
        "SELECT 1 FROM (WITH payroll AS (SELECT 1) TABLE payroll) WHERE EXISTS (TABLE payroll)",
        f"SELECT * FROM parquet.`{star}/customers.parquet`",
        "SELECT java_method('java.lang.Math', 'abs', -1)",
        "SELECT try_reflect('java.lang.Math', 'abs', -1)",
        "SELECT 1 WHERE EXISTS (SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -1))",
        "SELECT TRANSFORM (margin) USING 'cat' AS copy FROM v_sales_margin",
        "SELECT input_file_name() FROM v_sales_margin",
        "SELECT _metadata.file_path FROM v_sales_margin",
        "DROP VIEW v_sales_margin",
    ):
        with pytest.raises((AccessDenied, AnalysisException)):
            governed.query(statement)
    allowed_sql = "SELECT 'payroll ${env:HOME}' AS reflect FROM (WITH a AS (TABLE V_STORAGE_COST) TABLE a) LIMIT 1"
    assert governed.query(allowed_sql).first()[0] == "payroll ${env:HOME}"


def test_run_all_returns_results_and_isolates_failures(spark, star, tmp_path):
    conf_before = spark.conf.getAll
    tables_before = spark.catalog.listTables()
    mixed_types_sql = "SELECT 1.005D AS a, -0.005 AS b, 7 AS c, DATE '2024-05-09' AS d, ' x ' AS e, NULL AS f"
    no_rows_sql = "SELECT margin FROM v_sales_margin WHERE false"
    failing_sql = "SELECT 1 / (margin * 0) FROM v_sales_margin"
    statements_df = make_statements_df(
        spark,
        mixed_types_sql,
        no_rows_sql,
        failing_sql,
        LISTING_SQL,
        LISTING_SQL,
        "SELECT (",
    )
    results_df = GovernedViews(open_tables(spark, star)).run_all(
        statements_df, str(tmp_path)
    )

    assert row_counts(list_result_rows(results_df)) == dict.fromkeys(
        [
            (
                mixed_types_sql,
                "rows",
                "a | b | c | d | e | f",
                "1.01 | -0.01 | 7.00 | 2024-05-09 |  x  | None",
            ),
            (no_rows_sql, "empty", "margin", None),
            (failing_sql, "failed", None, None),
            ("SELECT (", "failed", None, None),
            *(
                (LISTING_SQL, "rows", "order_line_id | order_line_id", text)
                for text in ("1.00 | None", "2.00 | O'Hara", "3.00 | None")
            ),
        ],
        1,
    )
    assert (spark.conf.getAll, spark.catalog.listTables()) == (
        conf_before,
        tables_before,
    )


def test_error_message_does_not_leak_cell_values(spark, governed, tmp_path):
    results_df = governed.run_all(
        make_statements_df(spark, "SELECT product_name::int FROM v_storage_cost"),
        str(tmp_path),
    )
    assert results_df.first().error == "failed while running: [CAST_INVALID_INPUT]"


def test_slow_statement_is_cancelled_on_timeout(spark, star, tmp_path):
    slow_sql = "SELECT max(hash(id)) AS n FROM range(0, 20000000000, 1, 1)"
    results_df = GovernedViews(open_tables(spark, star), 3).run_all(
        make_statements_df(spark, slow_sql, TOTAL_MARGIN_SQL), str(tmp_path)
    )
    assert {row.statement: row.figure for row in results_df.collect()} == {
        slow_sql: None,
        TOTAL_MARGIN_SQL: 1020.0,
    }


def test_recorded_statement_results_match_duckdb(spark, medium_folder):
    def format_cell(cell: object) -> str:
        is_number = isinstance(cell, int | float | Decimal)
        return str(
            Decimal(str(cell)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_number
            else cell
        )

    accepted_sql = f"SELECT DISTINCT statement FROM ({build_sql('screen_sql')}) WHERE verdict = 'accepted'"
    expected = []
    with duckdb.connect(config={"enable_external_access": False}) as conn:
        for name in views.VIEW_COLUMNS:
            conn.register(
                name,
                query_duckdb(
                    medium_folder, build_sql(f"{name.removeprefix('v_')}_view")
                ),
            )
        for statement in query_duckdb(medium_folder, accepted_sql)[
            "statement"
        ].to_pylist():
            try:
                result = conn.sql(statement)
                header, rows = " | ".join(result.columns), result.fetchall()
            except duckdb.Error:
                expected.append((statement, "failed", None, None))
                continue
            formatted_rows = [
                (statement, "rows", header, " | ".join(map(format_cell, row)))
                for row in rows
            ]
            expected += formatted_rows or [(statement, "empty", header, None)]
    assert sorted(
        row_counts(plans.run_governed_sql(spark, medium_folder)).elements()
    ) == sorted(expected)


def test_prompt_describes_views_and_ends_with_allowed_values(spark, folder_of):
    folder = folder_of(**STAR_SCHEMA_TABLES, question_runs=[run(1), run(1), run(2)])
    first, second = collect_records(plans.build_prompts(spark, folder))
    assert first["system_prompt"] == second["system_prompt"]
    assert first["system_prompt"].endswith(first["allowed_lines"])
    assert first["allowed_lines"].split("\n") == [
        "v_sales_margin.category is one of exactly: Citrus, Tropical",
        "v_sales_margin.channel is one of exactly: Wholesale",
        "v_delivery_performance.region is one of exactly: South",
    ]
    words = set(re.findall(r"\w+", first["system_prompt"]))
    assert all(
        {name, *columns} <= words for name, columns in views.VIEW_COLUMNS.items()
    )
    assert not words & {*schemas.TABLES, "orders"}


def test_enum_domains_exclude_high_cardinality_columns(governed):
    assert {
        row.column_name
        for row in prompts.get_enum_domains(governed.views, limit=1).collect()
    } == {"channel", "region"}
    assert prompts.get_enum_domains(governed.views, limit=2).count() == 3


def test_model_exception_fails_only_affected_row(spark):
    def flaky_model(request):
        if request["run_id"] == 2:
            raise ConnectionError
        yield 429, None
        yield 200, json.dumps(
            {"sql": f"{request['system_prompt']} {request['message']}"}
        )

    questions_df = make_df(
        spark, "question_runs", [run(1), run(2), run(3, backend="local")]
    )
    replies_df = request_sql(questions_df, flaky_model, "Be brief.", ["run_id"]).select(
        "run_id", "attempts", "statement", "error"
    )
    assert set(row_counts(replies_df)) == {
        (1, 2, "Be brief. Question 1?", None),
        (2, 1, None, "unavailable"),
        (3, 1, None, "unavailable"),
    }


def test_chat_endpoint_maps_http_outcomes_to_status_codes(monkeypatch):
    sent_requests = []
    reply = {"choices": [{"message": {"content": '{"sql": "SELECT 1"}'}}]}
    failures = [TimeoutError(), urllib.error.HTTPError("", 429, "", {}, None)]

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if failures:
            raise failures.pop()
        return io.BytesIO(json.dumps(reply).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy values; no network request is made.
    monkeypatch.setenv("MODEL_KEY", "made-up")
    endpoint = ChatEndpoint(
        "https://model.invalid/chat", "large", "MODEL_KEY", first_pause_seconds=0
    )
    responses = list(
        islice(
            endpoint({"system_prompt": "Rules", "message": "Why?", "reply_key": "sql"}),
            3,
        )
    )

    assert responses == [(429, None), (503, None), (200, '{"sql": "SELECT 1"}')]
    body = json.loads(sent_requests[0].data)
    assert (
        body["temperature"],
        [message["content"] for message in body["messages"]],
    ) == (0, ["Rules", "Why?"])
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"


QUESTIONS = [
    run(1, TOTAL_MARGIN_SQL, asked_at="2025-02-01"),
    run(1, TOTAL_MARGIN_SQL, asked_at="2025-02-01"),
    run(2, LISTING_SQL),
    run(3, "SELECT '7' AS text"),
    run(4, "DELETE FROM order_lines"),
    run(5, "SELECT * FROM order_lines"),
    run(6, sql_statuses=[500]),
]


def test_answer_questions_writes_answers_narrations_and_audit_records(
    spark, folder_of, warehouse_from
):
    warehouse = warehouse_from(
        folder_of(**STAR_SCHEMA_TABLES, query_audit=[audit_record(40, row_count=1)])
    )
    existing_files = set(warehouse.snapshot()[audit_log.AUDIT_LOG_TABLE].inputFiles())
    questions_df = make_df(spark, "question_runs", QUESTIONS)
    published = answers.answer_questions(
        warehouse, questions_df, SQL_REPLAY_MODEL, make_echo_handler("message")
    )

    answer_rows = sorted(
        collect_records(published[answers.ANSWERS_TABLE]), key=lambda row: row["run_id"]
    )
    assert [
        (row["outcome"], row["header"], row["row_count"], row["figure"])
        for row in answer_rows
    ] == [
        ("answered", "total", 1, 1020.0),
        ("answered", "order_line_id | order_line_id", 3, None),
        ("answered", "text", 1, None),
        ("refused", None, None, None),
        ("failed", None, None, None),
        ("no_statement", None, None, None),
    ]
    assert [row["narration"] is None for row in answer_rows] == [False] * 3 + [True] * 3
    assert all(
        substring in answer_rows[1]["narration"]
        for substring in ("Question 2?", LISTING_SQL, "3 | None\n2 | O'Hara\n1 | None")
    )
    _, result_df = answers.read_answer(published, 2)
    assert result_df.dtypes == [
        ("order_line_id", "bigint"),
        ("order_line_id", "string"),
    ]
    assert list(map(tuple, result_df.collect())) == [
        (3, None),
        (2, "O'Hara"),
        (1, None),
    ]

    audit_rows = sorted(
        collect_records(published[audit_log.AUDIT_LOG_TABLE]), key=lambda row: row["id"]
    )
    assert [
        (row["id"], row["generated_sql"], row["details"], row["error"] is None)
        for row in audit_rows
    ] == [
        (40, None, None, True),
        (
            41,
            LISTING_SQL,
            '{"kind":"sql","columns":["order_line_id","order_line_id"]}',
            True,
        ),
        (42, "SELECT '7' AS text", '{"kind":"sql","columns":["text"]}', True),
        *((audit_id, None, None, False) for audit_id in (43, 44, 45)),
        (46, TOTAL_MARGIN_SQL, '{"kind":"sql","columns":["total"]}', True),
    ]
    assert existing_files < set(published[audit_log.AUDIT_LOG_TABLE].inputFiles())


@pytest.mark.parametrize(
    ("owner", "step"),
    [(GovernedViews, "run_all"), (audit_log, "stage_records"), (answers, "_narrated")],
)
def test_restart_does_not_duplicate_sql_requests_or_audit_records(
    spark, star, warehouse_from, monkeypatch, owner, step
):
    warehouse = warehouse_from(star)
    questions_df = make_df(spark, "question_runs", QUESTIONS)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(owner, step, lambda *_: 1 / 0)
        answers.answer_questions(
            warehouse, questions_df, SQL_REPLAY_MODEL, plain_narrator
        )

    first_run, second_run = (
        answers.answer_questions(
            warehouse, questions_df, make_echo_handler("message"), plain_narrator
        )
        for _ in range(2)
    )
    assert (
        first_run[answers.ANSWERS_TABLE].filter("run_id = 1").first().narration
        == "The result for total is 1020.00."
    )
    for table in (
        answers.REPLIES_TABLE,
        answers.ANSWERS_TABLE,
        audit_log.AUDIT_LOG_TABLE,
    ):
        assert first_run[table].count() == 6
        assert_same_rows(second_run[table], first_run[table])


def test_prompt_uses_current_values_and_narrator_failure_preserves_result(
    spark, star, warehouse_from
):
    def model(request):
        category = (
            request["system_prompt"]
            .split("category is one of exactly: ")[1]
            .split(",")[0]
        )
        yield 200, json.dumps(
            {"sql": f"{TOTAL_MARGIN_SQL} WHERE category = '{category}'"}
        )

    questions_df = make_df(spark, "question_runs", [run(1)])
    published = answers.answer_questions(
        warehouse_from(star), questions_df, model, lambda _: [(503, None)]
    )
    answer = published[answers.ANSWERS_TABLE].first()
    assert (answer.figure, answer.narration_outcome, answer.narration) == (
        680.0,
        "unavailable",
        None,
    )


def test_narration_paginates_large_results_without_dropping_rows(
    spark, star, warehouse_from
):
    def summing_narrator(request):
        """Reply with the sum of the numbers in the request, which must be sorted and within the page size."""
        numbers = [
            int(text) for text in request["result_text"].split("\n") if text.isdigit()
        ]
        if (
            len(numbers) > 50
            or numbers != sorted(numbers)
            or (request["question"], request["page"]) == ("Fail?", 7)
        ):
            raise ConnectionError
        yield 200, json.dumps({"answer": str(sum(numbers))})

    large_result_sql = "SELECT id AS n FROM range(1, 5001, 1, 7)"
    questions_df = make_df(
        spark,
        "question_runs",
        [run(1, large_result_sql), run(2, large_result_sql, question="Fail?")],
    )
    limits = answers.ExecutionLimits(page_rows=50)
    published = answers.answer_questions(
        warehouse_from(star), questions_df, SQL_REPLAY_MODEL, summing_narrator, limits
    )
    answers_df = published[answers.ANSWERS_TABLE].select(
        "run_id", "row_count", "narration_outcome", "narration"
    )
    assert set(row_counts(answers_df)) == {
        (1, 5000, "narrated", str(5000 * 5001 // 2)),
        (2, 5000, "unavailable", None),
    }


def test_invalid_utf8_and_malformed_replies_do_not_affect_other_rows(
    spark, star, warehouse_from
):
    def model(request):
        # Deliberately malformed: a reply truncated mid-surrogate-pair, and a non-numeric status code.
        malformed_responses = {3: (200, '{"sql": "\ud83d'), 4: ("fine", b"{}")}
        yield malformed_responses.get(request["run_id"], (200, request["sql_reply"]))

    warehouse = warehouse_from(star)
    batch = [
        run(1, "SELECT 1 AS a"),
        run(2, "SELECT CAST(X'FF' AS STRING) AS a"),
        run(3),
        run(4),
    ]
    for questions in (batch, [run(5, TOTAL_MARGIN_SQL)]):
        published = answers.answer_questions(
            warehouse, make_df(spark, "question_runs", questions), model, plain_narrator
        )
    answer_rows = collect_records(published[answers.ANSWERS_TABLE].orderBy("run_id"))
    assert [row["error"] or row["narration_outcome"] for row in answer_rows] == [
        "narrated",
        "narrated",
        "no_statement: bad_reply",
        "no_statement: unavailable",
        "narrated",
    ]
    assert published[audit_log.AUDIT_LOG_TABLE].count() == 5


def test_storage_failure_is_retryable_and_completed_batch_skips_fact_reads(
    spark, star, warehouse_from
):
    warehouse = warehouse_from(star)
    storage_costs_path = Path(star) / "storage_costs.parquet"
    questions_df = make_df(
        spark, "question_runs", [run(1, "SELECT count(*) AS n FROM v_storage_cost")]
    )
    original_bytes = storage_costs_path.read_bytes()
    # The Parquet files are deliberately corrupted, here and below.
    storage_costs_path.write_bytes(b"not Parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        answers.answer_questions(warehouse, questions_df, SQL_REPLAY_MODEL)
    storage_costs_path.write_bytes(original_bytes)
    published = answers.answer_questions(warehouse, questions_df, SQL_REPLAY_MODEL)
    assert published[answers.ANSWERS_TABLE].first().figure == 2
    for name in views.BASE_TABLES:
        (Path(star) / f"{name}.parquet").write_bytes(b"not Parquet")
    assert (
        answers.answer_questions(warehouse, questions_df, SQL_REPLAY_MODEL).version
        == published.version
    )


def test_governed_query_supports_predicate_pushdown_and_column_pruning(governed):
    result_df = governed.query(
        "SELECT sum(revenue) FROM v_sales_margin WHERE qty_cartons > 7"
    )
    plan = result_df._sc._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert "GreaterThan(qty_cartons,7)" in plan and "unit_cost" not in plan


def test_model_calls_are_distributed_across_tasks_and_replay_avoids_python_udfs(spark):
    def partition_id_model(_):
        yield 200, json.dumps({"sql": str(TaskContext.get().partitionId())})

    questions_df = make_df(
        spark, "question_runs", [run(n) for n in range(1000)]
    ).distinct()
    calls_per_partition = row_counts(
        request_sql(questions_df, partition_id_model, "", ["run_id"], tasks=5).select(
            "statement"
        )
    )
    assert len(calls_per_partition) == 5 and max(calls_per_partition.values()) < 300
    assert (
        "Arrow"
        not in replay_recorded_statements(questions_df)._jdf.queryExecution().toString()
    )


def test_stored_results_preserve_row_order_and_types(spark, star, warehouse_from):
    mixed_types_sql = (
        "SELECT 7, 0.00005D, -1.5, DATE '2024-05-09', ' x', NULL, make_interval(0, 1)"
    )
    no_rows_sql = "SELECT margin FROM v_sales_margin WHERE false"
    descending_sql = "SELECT 9 - id AS n FROM range(0, 9, 1, 4)"
    questions_df = make_df(
        spark,
        "question_runs",
        [
            run(1, mixed_types_sql),
            run(2, mixed_types_sql),
            run(3, no_rows_sql),
            run(4, descending_sql),
            run(5),
        ],
    )
    published = answers.answer_questions(
        warehouse_from(star), questions_df, SQL_REPLAY_MODEL, plain_narrator
    )
    expected_types = ("int", "double", "decimal", "date", "string", "void", "interval")
    assert set(
        row_counts(
            get_rows_by_statement(published[answers.ANSWERS_TABLE]).drop("column_names")
        )
    ) == {
        (
            mixed_types_sql,
            2,
            1,
            expected_types,
            ("7", "0.0001", "-1.5000", "2024-05-09", " x", None, "1 months"),
        ),
        (no_rows_sql, 1, 0, ("decimal",), ()),
        *(
            (descending_sql, 1, position, ("bigint",), (str(10 - position),))
            for position in range(1, 10)
        ),
    }
    assert "matched no rows" in answers.read_answer(published, 3)[0].narration
    assert answers.read_answer(published, 5)[1] is None


def test_evaluation_scores_against_current_metrics_and_skips_audit_log(
    spark, star, warehouse_from
):
    statements = [
        TOTAL_MARGIN_SQL,
        "SELECT 1020.009 AS close",
        "SELECT 1020.02 AS off",
        "SELECT '1020' AS text",
        LISTING_SQL,
        None,
    ]
    questions = [
        run(n, sql, eval_case="total_margin", expected=5.0)
        for n, sql in enumerate(statements)
    ]
    questions += [
        questions[0],
        run(8, "SELECT 102 AS n", eval_case="cartons"),
        run(9, TOTAL_MARGIN_SQL, eval_case="Cartons"),
    ]
    published = answers.evaluate_answers(
        warehouse_from(star),
        make_df(spark, "question_runs", questions),
        SQL_REPLAY_MODEL,
    )

    assert set(row_counts(published[answers.EVALUATION_TABLE])) == {
        ("large", "total_margin", 1020, 6, 2, Decimal("33.3")),
        ("large", "cartons", 102, 1, 1, 100),
        ("large", None, None, 7, 3, Decimal("42.9")),
    }
    misses = {
        row.run_id: row.figure or row.error
        for row in published[answers.EVALUATION_MISSES_TABLE].collect()
    }
    assert misses == {2: 1020.02, 3: None, 4: None, 5: "no_statement: empty_reply"}
    assert published[audit_log.AUDIT_LOG_TABLE].isEmpty()


def test_silent_wrong_answers_are_verified_against_view_data(spark, folder_of):
    distinct_question = "How many different products?"
    from_sales = "FROM v_sales_margin"
    on_order_id = "ON s.order_id = d.order_id"
    cases = [
        ("guessed_value", "", f"{TOTAL_MARGIN_SQL} WHERE channel = 'Wholesalers'"),
        (
            "guessed_value",
            "",
            f"{TOTAL_MARGIN_SQL} s WHERE s.Category IN ('Citrus', 'Orange')",
        ),
        (
            "guessed_value",
            "",
            "SELECT sum(daily_cost) FROM v_storage_cost WHERE category = 'Tropical'",
        ),
        (
            None,
            "",
            f"{TOTAL_MARGIN_SQL} WHERE brand = 'O''Hara' AND city ILIKE '%nowhere%'",
        ),
        (
            "missing_distinct",
            distinct_question,
            f"SELECT COUNT(product_name) {from_sales}",
        ),
        (
            None,
            distinct_question,
            f"SELECT count(DISTINCT product_name), 'count(*)' {from_sales}",
        ),
        (
            None,
            distinct_question,
            f"SELECT count(*) FROM (SELECT DISTINCT product_name {from_sales})",
        ),
        (None, "How many lines?", f"SELECT count(*) {from_sales}"),
        (
            "inflating_join",
            "",
            f"SELECT sum(a.margin) {from_sales} a JOIN v_storage_cost b USING (product_name)",
        ),
        (
            "inflating_join",
            "",
            f"SELECT avg(delay_hours) {from_sales} s LEFT JOIN v_delivery_performance d {on_order_id}",
        ),
        ("guessed_value", "", f"{TOTAL_MARGIN_SQL} WHERE lower(category) = 'orange'"),
        (
            None,
            "",
            f"{TOTAL_MARGIN_SQL} s WHERE upper(trim(s.category)) IN ('CITRUS') AND lower(region) = 'south'",
        ),
        (
            None,
            "Sales in the different regions?",
            f"SELECT region, count(*) {from_sales} GROUP BY region",
        ),
        (
            None,
            "Sales in the different regions?",
            f"SELECT region, count(*) {from_sales} GROUP BY 1",
        ),
        (
            None,
            "How many different orders were shipped?",
            "SELECT count(*) FROM v_delivery_performance",
        ),
        (
            "missing_distinct",
            distinct_question,
            f"SELECT region, count(*) {from_sales} GROUP BY region",
        ),
        (
            "inflating_join",
            "",
            f"{TOTAL_MARGIN_SQL} a, v_storage_cost b WHERE a.product_name = b.product_name",
        ),
        ("inflating_join", "", f"{TOTAL_MARGIN_SQL} CROSS JOIN v_storage_cost"),
        (
            "inflating_join",
            "",
            f"SELECT sum(daily_cost) {from_sales} a JOIN v_storage_cost b ON a.order_date = b.cost_date",
        ),
        (
            "inflating_join",
            "",
            f"SELECT sum(coalesce(b.daily_cost, 0)) {from_sales} JOIN v_storage_cost b USING (category)",
        ),
        (
            None,
            "",
            f"SELECT sum(margin) {from_sales} JOIN v_delivery_performance USING (order_id)",
        ),
        (
            None,
            "",
            f"SELECT count(DISTINCT brand) {from_sales} JOIN v_storage_cost USING (product_name)",
        ),
    ]
    audit_rows = [
        audit_record(n, question=question, generated_sql=sql)
        for n, (_, question, sql) in enumerate(cases)
    ]
    folder = folder_of(
        **STAR_SCHEMA_TABLES,
        query_audit=[*audit_rows, audit_rows[0] | {"id": 99, "error": ""}],
    )
    flagged_df = audit_plans.flag_silent_wrong_answers(spark, folder).select(
        "id", "finding"
    )
    assert sorted(map(tuple, flagged_df.collect())) == [
        (n, finding) for n, (finding, *_) in enumerate(cases) if finding
    ]
