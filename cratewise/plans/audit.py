"""Reports on the question service's audit log."""

from pyspark.sql import DataFrame, SparkSession

from cratewise.operators import audit, views
from cratewise.questions.silent_errors import detect_silent_errors
from cratewise.sources.warehouse import open_tables


def audit_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log in local time and register it as `v_query_audit`, which model-generated SQL cannot access."""
    view = audit.build_audit_view(open_tables(spark, folder)["query_audit"])
    view.createOrReplaceTempView(audit.AUDIT_VIEW_NAME)
    return view


def latest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent audit records."""
    return audit.get_latest_records(open_tables(spark, folder)["query_audit"])


def audit_failures_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Report query volume, failure rate and most frequent error by model and local date."""
    return audit.summarize_daily_failures(open_tables(spark, folder)["query_audit"])


def audit_result_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each model returned each result column."""
    return audit.count_result_columns(open_tables(spark, folder)["query_audit"])


def flag_silent_wrong_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag successful queries with a guessed filter value, a missing DISTINCT or join fan-out."""
    tables = open_tables(spark, folder)
    return detect_silent_errors(tables["query_audit"], views.build_all_views(tables))
