"""Jobs that answer a table of questions and evaluate models against known answers.

Each question has a `run_id`, `asked_at`, `question`, `model` and `backend`. Duplicate rows are dropped.
Each stage (replies, then outcomes with their audit records, then narrated answers) is published as soon as it
completes, so a restarted job resumes after the last completed stage instead of repeating paid model calls.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    current_timestamp,
    lit,
    when,
)

from cratewise.concurrency import MAX_CONCURRENCY
from cratewise.functions.text import row_text
from cratewise.jobs import audit_log
from cratewise.operators.ordering import get_max_key
from cratewise.operators.relational import prepare_for_skew_join
from cratewise.questions import narration, prompts, scoring
from cratewise.questions.governed import (
    MIN_READERS_TO_MATERIALIZE,
    GovernedViews,
    result_id,
)
from cratewise.questions.models import Model
from cratewise.questions.replies import request_sql, is_accepted
from cratewise.questions.results import read_result
from cratewise.sources.scratch import materialize, create_scratch_folder, scratch_scope
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

REPLIES_TABLE = "model_replies"
OUTCOMES_TABLE = "run_outcomes"
ANSWERS_TABLE = "answers"
RESULTS = "results"
EVALUATION_TABLE = "evaluation"
EVALUATION_MISSES_TABLE = "evaluation_misses"

_QUESTION_COLUMNS = ("run_id", "asked_at", "question", "model", "backend")
_RESULT_COLUMNS = (
    "columns",
    "column_types",
    "header",
    "row_count",
    "figure",
    "result_folder",
    "result_schema",
)
_OUTCOME_COLUMNS = (
    *_QUESTION_COLUMNS,
    "statement",
    "outcome",
    "error",
    *_RESULT_COLUMNS,
)
_MISS_COLUMNS = (
    "run_id",
    "model",
    "eval_case",
    "statement",
    "outcome",
    "target",
    "figure",
    "row_count",
    "error",
)


@dataclass(frozen=True)
class ExecutionLimits:
    """Limits on the load that a batch of questions puts on the cluster and the model.

    A statement that exceeds the `statement_seconds` timeout is cancelled and marked as failed. Model calls are
    distributed over `model_tasks` tasks (default: one per core). Each narration request has up to `page_rows` rows.
    """

    statement_seconds: float | None = None
    statements_at_once: int = MAX_CONCURRENCY
    model_tasks: int | None = None
    page_rows: int = narration.PAGE_ROWS


def create_questions(
    tables: Tables, texts: Sequence[str], model_name: str
) -> DataFrame:
    """Build a questions DataFrame with the current timestamp and run IDs that follow the highest stored one."""
    max_run_id = (
        get_max_key(tables[REPLIES_TABLE], "run_id") if REPLIES_TABLE in tables else 0
    )
    questions = tables.spark.createDataFrame(
        enumerate(texts, max_run_id + 1), "run_id bigint, question string"
    )
    return questions.withColumns(
        {
            "asked_at": current_timestamp(),
            "model": lit(model_name),
            "backend": lit("hosted"),
        }
    )


def build_eval_questions(
    tables: Tables, model_name: str, repeats: int = 3
) -> DataFrame:
    """Return the built-in test questions with their `eval_case`, repeated because model output is nondeterministic."""
    case_by_question = create_map(
        *(
            lit(item)
            for case, text in scoring.TEST_QUESTIONS.items()
            for item in (text, case)
        )
    )
    questions = create_questions(
        tables, [*scoring.TEST_QUESTIONS.values()] * repeats, model_name
    )
    return questions.withColumn("eval_case", case_by_question[col("question")])


def _exclude_existing_runs(tables: Tables, name: str, runs: DataFrame) -> DataFrame:
    return runs.join(tables[name], "run_id", "left_anti") if name in tables else runs


def generate_sql(
    warehouse: Warehouse,
    questions: DataFrame,
    model: Model,
    system_prompt: str,
    tasks: int | None = None,
) -> Snapshot:
    """Request SQL for each question without a stored reply, and publish the replies with their `statement` or `error`."""
    txn = warehouse.draft()
    new_questions = _exclude_existing_runs(txn, REPLIES_TABLE, questions.distinct())
    txn.append(
        REPLIES_TABLE,
        request_sql(new_questions, model, system_prompt, _QUESTION_COLUMNS, tasks),
    )
    return txn.publish()


def _join_outcomes(replies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each run to the outcome of its statement. Runs with the same statement share a single execution."""
    is_answered = col("row_count").isNotNull()
    outcome = (
        when(col("statement").isNull(), "no_statement")
        .when(~is_accepted(), "refused")
        .when(is_answered, "answered")
        .otherwise("failed")
    )
    error = when(is_accepted(), col("error")).otherwise(
        concat_ws(": ", outcome, "verdict")
    )
    return (
        replies.drop("error")
        .withColumn("result_id", result_id())
        .join(outcomes.drop("statement"), "result_id", "left")
        .withColumns(
            {
                "outcome": outcome,
                "error": error,
                "header": when(is_answered, row_text(col("columns"))),
            }
        )
    )


def _get_pending_runs(
    tables: Tables, source_table: str, target_table: str
) -> DataFrame | None:
    """Return the source runs missing from the target table, or None if the target exists and is up to date."""
    runs = _exclude_existing_runs(tables, target_table, tables[source_table])
    return None if target_table in tables and runs.isEmpty() else runs


def _narrated(
    outcomes: DataFrame, narrator: Model | None, limits: ExecutionLimits
) -> DataFrame:
    null_string = lit(None).cast("string")
    is_answered = col("outcome") == "answered"
    unnarrated = outcomes.withColumns(
        {"narration_outcome": null_string, "narration": null_string}
    )
    if narrator is None:
        return unnarrated
    narrations = narration.narrate_stored_results(
        outcomes.filter(is_answered), narrator, limits.page_rows, limits.model_tasks
    )
    return unnarrated.filter(~is_answered).unionByName(
        outcomes.join(prepare_for_skew_join(narrations), list(narration.SUBJECT_KEY))
    )


@scratch_scope()
def answer_questions(
    warehouse: Warehouse,
    questions: DataFrame,
    model: Model,
    narrator: Model | None = None,
    limits: ExecutionLimits = ExecutionLimits(),
) -> Snapshot:
    """Answer all unanswered questions and append one audit record for each.

    The `answers` table stores each run's `outcome` (`no_statement`, `refused`, `failed` or `answered`) and,
    for answered runs, the folder containing the full result. A narrator failure affects only the narration.
    Each view is materialized once and shared by a batch's prompt and statements. Small batches use the lazy
    views instead, and a stage with no pending work does not scan the fact tables.
    """
    tables = warehouse.snapshot()
    governed = GovernedViews(
        tables, limits.statement_seconds, limits.statements_at_once
    )
    new_question_count = (
        _exclude_existing_runs(tables, REPLIES_TABLE, questions)
        .limit(MIN_READERS_TO_MATERIALIZE)
        .count()
    )
    with governed.sharing(
        prompts.ENUM_COLUMNS.values()
        if new_question_count == MIN_READERS_TO_MATERIALIZE
        else ()
    ):
        if REPLIES_TABLE not in tables or new_question_count:
            generate_sql(
                warehouse,
                questions,
                model,
                prompts.live_prompt(governed.views),
                limits.model_tasks,
            )

        txn = warehouse.draft()
        if (
            replies := _get_pending_runs(txn, REPLIES_TABLE, OUTCOMES_TABLE)
        ) is not None:
            query_results = governed.run_all(
                replies.filter(is_accepted()), warehouse.new_folder(RESULTS)
            )
            txn.append(
                OUTCOMES_TABLE,
                _join_outcomes(replies, query_results).select(*_OUTCOME_COLUMNS),
            )
            audit_log.stage_records(txn, txn[OUTCOMES_TABLE])
            txn.publish()

    txn = warehouse.draft()
    if (outcomes := _get_pending_runs(txn, OUTCOMES_TABLE, ANSWERS_TABLE)) is not None:
        txn.append(
            ANSWERS_TABLE,
            _narrated(materialize(outcomes, "outcomes"), narrator, limits),
        )
        txn.publish()
    return warehouse.snapshot()


def read_answer(tables: Tables, run_id: int) -> tuple[Row, DataFrame | None]:
    """Return a run's row from `answers` and, if it was answered, its stored result as a typed DataFrame."""
    answer = tables[ANSWERS_TABLE].filter(col("run_id") == run_id).first()
    if answer is None:
        raise KeyError(f"there is no answer for run {run_id}")
    return answer, (
        read_result(tables.spark, answer) if answer["result_folder"] else None
    )


@scratch_scope()
def evaluate_answers(
    warehouse: Warehouse,
    questions: DataFrame,
    model: Model,
    tolerance: float = scoring.TOLERANCE,
    limits: ExecutionLimits = ExecutionLimits(),
) -> Snapshot:
    """Evaluate the model on questions whose `eval_case` is a gold metric, and publish pass rates and misses.

    Model replies are never reused between calls. Statements are validated and restricted to the governed
    views as usual, but nothing is audited or narrated.
    """
    txn = warehouse.draft()
    governed = GovernedViews(txn, limits.statement_seconds, limits.statements_at_once)
    # The gold metrics scan every view in full, regardless of which statements the model generates.
    with governed.sharing(governed.views):
        targets = materialize(
            scoring.gold_metrics(governed.views).toDF("eval_case", "target"), "targets"
        )
        eval_questions = questions.join(targets, "eval_case", "left_semi").distinct()
        prompt = prompts.live_prompt(governed.views)
        passthrough_columns = ("run_id", "model", "eval_case")
        replies = materialize(
            request_sql(
                eval_questions, model, prompt, passthrough_columns, limits.model_tasks
            ),
            "replies",
        )
        query_results = governed.run_all(
            replies.filter(is_accepted()), create_scratch_folder(txn.spark, RESULTS)
        )
        scored = _join_outcomes(replies, query_results).join(targets, "eval_case")
        scored = scored.withColumn(
            "hit", scoring.is_within_tolerance(col("figure"), col("target"), tolerance)
        )
        txn.replace(
            EVALUATION_TABLE,
            scoring.compute_pass_rates(scored, ["model"], ["eval_case", "target"]),
        )
        txn.replace(
            EVALUATION_MISSES_TABLE, scored.filter(~col("hit")).select(*_MISS_COLUMNS)
        )
    log.info(
        "%d test runs missed; the table %s lists them",
        txn[EVALUATION_MISSES_TABLE].count(),
        EVALUATION_MISSES_TABLE,
    )
    return txn.publish()
