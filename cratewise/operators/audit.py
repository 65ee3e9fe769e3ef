"""Views and aggregations over the audit log of questions sent to a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    desc,
    explode,
    substring,
    transform,
    try_variant_get,
    when,
)

from cratewise.functions.json_text import parse_json_object, string_value
from cratewise.functions.numbers import percent_of_total
from cratewise.functions.times import to_local_time
from cratewise.operators.ordering import top_n
from cratewise.operators.relational import sum_counts, most_frequent

AUDIT_VIEW_NAME = "v_query_audit"

# The time zone in which staff read the log, and the length of the audit view's SQL preview in characters.
LOCAL_TIMEZONE = "Asia/Kuala_Lumpur"
PREVIEW_LENGTH = 80


def is_failed() -> Column:
    """Return whether a question ended in an error, even with an empty message. A wrong answer is not a failure."""
    return col("error").isNotNull().alias("failed")


def build_audit_view(log_df: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Return the audit log with local timestamps and a truncated preview of each SQL statement."""
    return log_df.select(
        "id",
        to_local_time("asked_at", timezone).alias("asked_local"),
        "model",
        "question",
        substring("generated_sql", 1, PREVIEW_LENGTH).alias("sql_preview"),
        is_failed(),
    )


def get_latest_records(log_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` records, ranked newest first. Timestamp ties are broken by descending id."""
    records_df = log_df.select(
        "id", "asked_at", "question", "model", "generated_sql", "error", "details"
    )
    return top_n(records_df, [desc("asked_at"), desc("id")], limit)


def summarize_daily_failures(
    log_df: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Return the question count, failure count, failure rate and most frequent error per model and local date."""
    local_date = to_local_time("asked_at", timezone).cast("date").alias("local_date")
    question_count = F.sum("records")
    failed_count = sum_counts(when(is_failed(), col("records")))
    return (
        log_df.groupBy("model", local_date, "error")
        .agg(count("*").alias("records"))
        .groupBy("model", "local_date")
        .agg(
            question_count.alias("question_count"),
            failed_count.alias("failed_count"),
            percent_of_total(failed_count, question_count).alias("failed_pct"),
            most_frequent("error", "records").alias("top_error"),
        )
    )


def count_result_columns(log_df: DataFrame) -> DataFrame:
    """Count answers per model and result column name, with the first and last `asked_at` timestamps.

    `details` values repeat heavily, so they are aggregated first and each distinct value is parsed once per model.
    """
    details_df = (
        log_df.filter(col("details").isNotNull())
        .groupBy("model", "details")
        .agg(
            count("*").alias("records"),
            F.min("asked_at").alias("first"),
            F.max("asked_at").alias("last"),
        )
        .withColumn("parsed", parse_json_object(col("details"), "kind", "columns"))
    )
    column_names = transform(
        try_variant_get("parsed.columns", "$", "array<variant>"), string_value
    )
    sql_column_names = when(
        string_value(col("parsed.kind")) == "sql",
        array_distinct(array_compact(column_names)),
    )
    return (
        details_df.withColumn("column_name", explode(sql_column_names))
        .groupBy("model", "column_name")
        .agg(
            F.sum("records").alias("question_count"),
            F.min("first").alias("first_asked"),
            F.max("last").alias("last_asked"),
        )
    )
