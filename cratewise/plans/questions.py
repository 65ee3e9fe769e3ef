"""Plans for the text-to-SQL service. By default, model responses recorded in `question_runs` are replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratewise.functions.json_text import extract_json_string
from cratewise.functions.text import format_table
from cratewise.jobs import answers
from cratewise.jobs.answers import ExecutionLimits
from cratewise.operators import audit, views
from cratewise.operators.relational import explode_non_null
from cratewise.questions import narration, prompts, results, scoring
from cratewise.questions.governed import GovernedViews
from cratewise.questions.models import (
    NARRATION_REPLAY_MODEL,
    SQL_REPLAY_MODEL,
    Model,
    plain_narrator,
)
from cratewise.questions.replies import is_accepted, extract_logged_statements
from cratewise.sources.scratch import create_scratch_folder
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import open_tables, create_scratch_warehouse


def _select_questions(tables: Tables, *extra_columns: str) -> DataFrame:
    base_columns = ("run_id", "asked_at", "question", "model", "backend")
    return tables["question_runs"].select(
        *base_columns, SQL_REPLAY_MODEL.statuses, SQL_REPLAY_MODEL.reply, *extra_columns
    )


def enum_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct categories, channels and regions in the reporting views."""
    return prompts.get_enum_domains(views.build_all_views(open_tables(spark, folder)))


def gold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ten ground-truth metrics used to evaluate answers."""
    return scoring.gold_metrics(views.build_all_views(open_tables(spark, folder)))


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model prompt for each question."""
    tables = open_tables(spark, folder)
    questions = tables["question_runs"].select("run_id", "question").distinct()
    return prompts.with_prompts(questions, views.build_all_views(tables))


def generate_sql(
    spark: SparkSession, folder: str, model: Model = SQL_REPLAY_MODEL
) -> DataFrame:
    """Return the model-generated SQL statement for each question, or the error if generation failed."""
    tables = open_tables(spark, folder)
    output_tables = answers.generate_sql(
        create_scratch_warehouse(tables),
        _select_questions(tables),
        model,
        prompts.system_prompt(),
    )
    return output_tables[answers.REPLIES_TABLE].select(
        "run_id", "attempts", "statement", "error"
    )


def screen_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text-based screening verdict for each logged SQL statement."""
    return extract_logged_statements(
        open_tables(spark, folder)["question_runs"], "run_id"
    )


def run_governed_sql(
    spark: SparkSession, folder: str, limits: ExecutionLimits = ExecutionLimits()
) -> DataFrame:
    """Run each distinct accepted statement with access restricted to the reporting views and return the results."""
    tables = open_tables(spark, folder)
    replies = tables["question_runs"].select("sql_reply").distinct()
    accepted_df = extract_logged_statements(replies).filter(is_accepted())
    governed_views = GovernedViews(
        tables, limits.statement_seconds, limits.statements_at_once
    )
    return results.list_result_rows(
        governed_views.run_all(accepted_df, create_scratch_folder(spark, "results"))
    )


def _run_answer_pipeline(
    tables: Tables,
    model: Model,
    narrator: Model | None,
    limits: ExecutionLimits,
    *extra_tables: str
) -> Tables:
    warehouse = create_scratch_warehouse(tables, *views.BASE_TABLES, *extra_tables)
    return answers.answer_questions(
        warehouse, _select_questions(tables), model, narrator, limits
    )


def answer_questions(
    spark: SparkSession,
    folder: str,
    model: Model = SQL_REPLAY_MODEL,
    narrator: Model = plain_narrator,
    limits: ExecutionLimits = ExecutionLimits(),
) -> DataFrame:
    """Run each question through SQL generation, screening, execution, audit logging and narration."""
    return _run_answer_pipeline(open_tables(spark, folder), model, narrator, limits)[
        answers.ANSWERS_TABLE
    ].select(
        "run_id",
        "question",
        "model",
        "statement",
        "outcome",
        "header",
        "row_count",
        "figure",
        "narration",
    )


def stored_answer_rows(
    spark: SparkSession,
    folder: str,
    model: Model = SQL_REPLAY_MODEL,
    limits: ExecutionLimits = ExecutionLimits(),
) -> DataFrame:
    """Return the stored result rows for each answer, in order, with their column names and types."""
    return results.get_rows_by_statement(
        _run_answer_pipeline(open_tables(spark, folder), model, None, limits)[
            answers.ANSWERS_TABLE
        ]
    )


def _run_evaluation(tables: Tables, model: Model, limits: ExecutionLimits) -> Tables:
    warehouse = create_scratch_warehouse(tables, *views.BASE_TABLES)
    return answers.evaluate_answers(
        warehouse, _select_questions(tables, "eval_case"), model, limits=limits
    )


def evaluate_answers(
    spark: SparkSession,
    folder: str,
    model: Model = SQL_REPLAY_MODEL,
    limits: ExecutionLimits = ExecutionLimits(),
) -> DataFrame:
    """Compute each model's pass rate on the evaluation questions against the current gold metrics."""
    return _run_evaluation(open_tables(spark, folder), model, limits)[
        answers.EVALUATION_TABLE
    ]


def evaluation_misses(
    spark: SparkSession,
    folder: str,
    model: Model = SQL_REPLAY_MODEL,
    limits: ExecutionLimits = ExecutionLimits(),
) -> DataFrame:
    """Return evaluation runs that did not match their gold metric, with the statement and its value or error."""
    return _run_evaluation(open_tables(spark, folder), model, limits)[
        answers.EVALUATION_MISSES_TABLE
    ]


def append_audit_records(
    spark: SparkSession,
    folder: str,
    model: Model = SQL_REPLAY_MODEL,
    limits: ExecutionLimits = ExecutionLimits(),
) -> DataFrame:
    """Append an audit record for each question and return the full audit log."""
    audit_log = _run_answer_pipeline(
        open_tables(spark, folder), model, None, limits, "query_audit"
    )["query_audit"]
    return audit_log.select(
        "id",
        "asked_at",
        "question",
        "model",
        "generated_sql",
        "details",
        "error",
        audit.is_failed(),
    )


def narrate_results(
    spark: SparkSession, folder: str, narrator: Model = NARRATION_REPLAY_MODEL
) -> DataFrame:
    """Format each displayed result as a text table and add its narration, if any."""
    runs = open_tables(spark, folder)["question_runs"].dropna(
        subset=["shown_columns", "shown_rows"]
    )
    result_text = format_table(col("shown_columns"), col("shown_rows")).alias(
        "result_text"
    )
    replay_columns = (NARRATION_REPLAY_MODEL.statuses, NARRATION_REPLAY_MODEL.reply)
    statement = extract_json_string(col("sql_reply"), "sql").alias("statement")
    results_df = runs.select(
        "run_id", "question", "backend", statement, result_text, *replay_columns
    ).distinct()
    narrated_df = narration.narrate(
        results_df, narrator, keep=["run_id", "result_text"]
    )
    return narrated_df.withColumnRenamed("narration_outcome", "outcome")


def check_grounded(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every number in each logged narration appears in the corresponding query result."""
    runs = open_tables(spark, folder)["question_runs"].filter(
        col("shown_rows").isNotNull()
    )
    answer = explode_non_null(
        extract_json_string(col("narration_reply"), "answer")
    ).alias("answer")
    return narration.check_grounded(
        runs.select("run_id", "shown_rows", answer), "answer", "shown_rows"
    ).distinct()


def score_recorded_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pass rates for recorded evaluation runs by model, month and case."""
    return scoring.score_recorded_answers(open_tables(spark, folder)["question_runs"])


def answer_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how consistently each model generates the same statement for an evaluation question."""
    return scoring.compute_statement_stability(
        open_tables(spark, folder)["question_runs"]
    )
