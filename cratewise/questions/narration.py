"""Generate natural-language narrations of query results and check that they are grounded in the data."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    format_string,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cratewise.functions.text import extract_numbers, format_table
from cratewise.operators.relational import prepare_for_skew_join, union_all
from cratewise.questions.models import Model
from cratewise.questions.prompts import NARRATOR_PROMPT
from cratewise.questions.replies import ask, request_in_series, deal
from cratewise.questions.results import read_text_rows, with_positions
from cratewise.sources.scratch import materialize

NARRATED = "narrated"
PAGE_ROWS = 200

# Deduplication key: answers with the same values in these columns form one subject and share a narration.
SUBJECT_KEY = ("result_folder", "question", "backend")

_METADATA_COLUMNS = (*SUBJECT_KEY, "statement", "row_count", "page", "pages")
_MESSAGE_TEMPLATE = "Question: %s\n\nStatement: %s\n\n%s:\n%s"
_BUNDLE_PAGES, _BUNDLE_QUESTIONS = 25, 4096


def narrate(
    results: DataFrame, narrator: Model, keep: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Generate a narration of each row's `result_text`, with its `question` and `statement` as context.

    Returns the `keep` columns, the `narration`, and a `narration_outcome` that distinguishes an outage
    (`unavailable`) from a malformed reply (`empty_reply`, `bad_reply`). Failed rows are retained.
    An optional `heading` column labels the text in the prompt.
    """
    message = format_string(
        _MESSAGE_TEMPLATE,
        "question",
        coalesce("statement", lit("(not recorded)")),
        "heading" if "heading" in results.columns else lit("Result"),
        "result_text",
    )
    replies = ask(
        results.withColumn("message", message),
        narrator,
        NARRATOR_PROMPT,
        "answer",
        keep,
        tasks,
    )
    return replies.select(
        *keep,
        coalesce("error", lit(NARRATED)).alias("narration_outcome"),
        col("text").alias("narration"),
    )


def _collect_sorted(value_col: str, order_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _batch_pages(results: DataFrame, page_rows: int, fan_in: int) -> DataFrame:
    """Paginate results and batch consecutive pages into `texts`, starting at `page`. An empty result has one page.

    No batch crosses a multiple of `fan_in`, so all of its narrations belong to the same summary page.
    """
    pages = (
        with_positions(read_text_rows(results))
        .groupBy("result_folder", ceil(col("position") / page_rows).alias("page"))
        .agg(_collect_sorted("cells", "position").alias("rows"))
    )
    empty_results = results.filter(col("row_count") == 0).withColumn("page", lit(1))
    return (
        union_all([results.join(pages, "result_folder"), empty_results])
        .withColumn(
            "text",
            make_valid_utf8(format_table(col("columns"), coalesce("rows", array()))),
        )
        .groupBy(
            "result_folder",
            *(ceil(col("page") / size) for size in (fan_in, _BUNDLE_PAGES)),
        )
        .agg(
            F.min("page").alias("page"), _collect_sorted("text", "page").alias("texts")
        )
        .select("result_folder", "page", "texts")
    )


def _batch_subjects(subjects: DataFrame) -> DataFrame:
    """Hash each result's `subjects` into blocks. The target size is its page count, capped at `_BUNDLE_QUESTIONS`.

    The result is replicated once per block, which amounts to about one page per subject.
    """
    counts = subjects.groupBy("result_folder").count()
    num_blocks = ceil(col("count") / least("pages", lit(_BUNDLE_QUESTIONS)))
    subject = struct(
        *(make_valid_utf8(name).alias(name) for name in ("question", "backend"))
    )
    return (
        subjects.join(prepare_for_skew_join(counts), "result_folder")
        .withColumn("block", pmod(xxhash64(*SUBJECT_KEY), num_blocks))
        .groupBy("result_folder", "statement", "row_count", "pages", "block")
        .agg(collect_list(subject).alias("subjects"))
    )


def _build_page_requests(metadata: dict, texts: list[str]) -> Iterator[dict]:
    for page, text in enumerate(texts, metadata["page"]):
        heading = (
            f"Result, page {page} of {metadata['pages']}"
            if metadata["pages"] > 1
            else "Result"
        )
        message = _MESSAGE_TEMPLATE % (
            metadata["question"],
            metadata["statement"],
            heading,
            text,
        )
        yield metadata | {
            "page": page,
            "heading": heading,
            "result_text": text,
            "message": message,
        }


def _unpack_bundle(bundle: dict) -> Iterator[tuple[dict, Iterator[dict]]]:
    metadata = {name: bundle[name] for name in _METADATA_COLUMNS if name in bundle}
    for subject in bundle["subjects"]:
        yield metadata | subject, _build_page_requests(
            metadata | subject, bundle["texts"]
        )


def _narrate_pages(
    answers: DataFrame, narrator: Model, page_rows: int, fan_in: int, tasks: int | None
) -> DataFrame:
    """Send one request per subject and page, and return a narration per subject and page batch, one line per page.

    Joining subject blocks to page batches avoids materializing a row for every subject-page pair.
    """
    page_count = greatest(ceil(col("row_count") / page_rows), lit(1)).alias("pages")
    subjects = materialize(
        answers.select(*SUBJECT_KEY, "statement", "row_count", page_count).distinct(),
        "subjects",
    )
    results = answers.select(
        "result_folder", "result_schema", "row_count", "columns"
    ).distinct()
    page_batches = _batch_pages(results, page_rows, fan_in).hint("merge")
    bundles = deal(
        _batch_subjects(subjects).join(page_batches, "result_folder"),
        ("result_folder", "block", "page"),
        tasks,
    )
    metadata_schema = (
        subjects.withColumn("page", col("pages")).select(*_METADATA_COLUMNS).schema
    )
    error = array_min("replies.error")
    return request_in_series(
        bundles, _unpack_bundle, metadata_schema, narrator, NARRATOR_PROMPT, "answer"
    ).select(
        *_METADATA_COLUMNS,
        coalesce(error, lit(NARRATED)).alias("narration_outcome"),
        when(error.isNull(), array_join("replies.text", "\n")).alias("narration"),
    )


def _build_summary_requests(narrations: DataFrame, fan_in: int) -> DataFrame:
    """Build one summary request for each group of up to `fan_in` consecutive narrated pages."""
    heading = format_string(
        "Summaries of consecutive parts of the result, page %d of %d", "page", "pages"
    )
    return (
        narrations.withColumn("part", col("page"))
        .withColumns({name: ceil(col(name) / fan_in) for name in ("page", "pages")})
        .groupBy(*_METADATA_COLUMNS)
        .agg(
            array_join(_collect_sorted("narration", "part"), "\n").alias("result_text")
        )
        .withColumn("heading", heading)
    )


def narrate_stored_results(
    answers: DataFrame,
    narrator: Model,
    page_rows: int = PAGE_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Narrate stored results of any size, returning a `narration` and `narration_outcome` per `SUBJECT_KEY`.

    Every row is sent to the narrator, at most `page_rows` per request. Page narrations are then summarized
    hierarchically, in groups of that size, until one remains. If any request fails, the subject's narration is null.
    """
    fan_in = max(page_rows, 2)
    pending = _narrate_pages(answers, narrator, page_rows, fan_in, tasks)
    finished = []
    while True:
        narrations = materialize(pending, "narrations")
        is_failed = col("narration_outcome") != NARRATED
        finished.append(narrations.filter(is_failed | (col("pages") == 1)))
        unfinished = narrations.filter(col("pages") > 1).join(
            narrations.filter(is_failed), list(SUBJECT_KEY), "left_anti"
        )
        if unfinished.isEmpty():
            agg_exprs = (
                F.min(name).alias(name) for name in ("narration_outcome", "narration")
            )
            return union_all(finished).groupBy(*SUBJECT_KEY).agg(*agg_exprs)
        pending = narrate(
            _build_summary_requests(unfinished, fan_in),
            narrator,
            _METADATA_COLUMNS,
            tasks,
        )


def check_grounded(df: DataFrame, narration_col: str, rows_col: str) -> DataFrame:
    """Replace the narration and rows columns with counts of the numbers cited and of those that match no cell."""
    cells = array_compact(flatten(array_compact(rows_col)))
    ungrounded = F.filter(
        "figures", lambda number: ~array_contains("cells", replace(number, lit(",")))
    )
    return (
        df.withColumns({"figures": extract_numbers(col(narration_col)), "cells": cells})
        .withColumn("ungrounded", ungrounded)
        .select(
            *df.drop(narration_col, rows_col).columns,
            array_size("figures").alias("figure_count"),
            array_size("ungrounded").alias("ungrounded_count"),
            get("ungrounded", 0).alias("first_ungrounded"),
            (array_size("ungrounded") == 0).alias("grounded"),
        )
    )
