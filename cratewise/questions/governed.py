"""Execute SQL statements with access restricted to the three reporting views.

This guards against model errors. It is not a security boundary: statements still run with the
job's own credentials, which should follow the principle of least privilege.
"""

import json
import re
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, lower, make_valid_utf8, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from cratewise.concurrency import MAX_CONCURRENCY, run_concurrently
from cratewise.operators import views
from cratewise.questions.results import write_result
from cratewise.sources.files import Folder
from cratewise.sources.scratch import materialize, create_scratch_folder, scratch_scope
from cratewise.sources.tables import Tables

_RESTRICTED_SESSION_CONF = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Catalyst classes that `java_method`, `reflect`, `TRANSFORM ... USING`, `input_file_name`, `from_protobuf` and Hive
# functions resolve to.
_HOST_ACCESS_PATTERN = re.compile(
    r"CallMethodViaReflection|TryReflect|ScriptTransformation|InputFile|Protobuf|\.hive\."
)

# Error messages that indicate a storage or cluster failure.
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"IOException|FileNotFoundException|FAILED_READ_FILE|ExecutorLostFailure|FetchFailed"
    r"|SparkContext was shut down|stopped SparkContext"
)
# SQLSTATE classes for data errors. These are never transient, even if the message quotes text matching the above.
_DATA_ERROR_PATTERN = re.compile(r"SQLSTATE: (?:2[123]|P0)")
_ERROR_CONDITION_PATTERN = re.compile(r"\[[A-Z][A-Z_.]+\]")

# With at least this many readers, materializing a view is cheaper than recomputing its joins for each one.
MIN_READERS_TO_MATERIALIZE = 4

_STATEMENTS_PER_PAGE = 1000
_OUTCOME_SCHEMA = pa.schema(
    {
        "result_id": pa.string(),
        "statement": pa.string(),
        "error": pa.string(),
        "result_folder": pa.string(),
        "columns": pa.list_(pa.string()),
        "column_types": pa.list_(pa.string()),
        "result_schema": pa.string(),
        "row_count": pa.int64(),
        "figure": pa.float64(),
    }
)


class AccessDenied(Exception):
    """Raised when a statement attempts anything other than reading the reporting views."""


class GovernedViews:
    """Exposes the reporting views over stored tables in an isolated Spark session."""

    def __init__(
        self,
        tables: Tables,
        time_limit_seconds: float | None = None,
        at_once: int = MAX_CONCURRENCY,
    ):
        self.spark = tables.spark
        self._time_limit = time_limit_seconds
        self._at_once = at_once
        self._session = _create_restricted_session(self.spark)
        self._tables = Tables(self._session, tables.stored, tables.notes)
        self._shared: set[str] = set()
        self.views = views.build_all_views(tables)
        for name in self.views:
            views.register(self._tables, name)

    @contextmanager
    def sharing(self, view_names: Iterable[str]) -> Iterator[None]:
        """Materialize the given views once for reuse within the `with` block, which is also a `scratch_scope`."""
        lazy_views = {
            name: self.views[name] for name in view_names if name not in self._shared
        }
        with scratch_scope():
            try:
                run_concurrently(
                    self.spark, *(partial(self._share, name) for name in lazy_views)
                )
                yield
            finally:
                self.views.update(lazy_views)
                self._shared.difference_update(lazy_views)
                for name in lazy_views:
                    views.register(self._tables, name)

    def _share(self, name: str) -> None:
        joined_df = views.join_view_tables(self._tables, name)
        path = f"{create_scratch_folder(self.spark, name)}/rows"
        joined_df.write.parquet(path)
        caller_df, restricted_df = (
            session.read.schema(joined_df.schema).parquet(path)
            for session in (self.spark, self._session)
        )
        self.views[name] = views.VIEW_PROJECTIONS[name](caller_df)
        views.VIEW_PROJECTIONS[name](restricted_df).createOrReplaceTempView(name)
        self._shared.add(name)

    def query(self, statement: str) -> DataFrame:
        """Validate a SELECT and return its lazy DataFrame. Raises `AccessDenied` or a Spark error before execution."""
        sql_text = statement.strip().rstrip(";")
        if not sql_text.lower().startswith("select"):
            raise AccessDenied("only a SELECT may run")
        result_df = self._session.sql(sql_text)
        # The analyzed plan shows what is actually read, regardless of how identifiers are written, built or nested.
        json.loads(
            result_df._jdf.queryExecution().analyzed().toJSON(),
            object_hook=_reject_external_access,
        )
        return result_df

    def run_all(self, statements: DataFrame, folder: str) -> DataFrame:
        """Run each distinct `statement` as a separate Spark job and write its full result under `folder`.

        Returns one row per statement with its `result_id` and either an `error` or the output of `write_result`.
        Storage and cluster failures are raised instead. Tasks cannot submit SQL, so statements are fetched to the
        driver in pages; result rows never leave the executors. Views used by several statements are materialized once.
        """
        results_path = Folder(self.spark, folder).create().uri
        outcomes_path = create_scratch_folder(self.spark, "outcomes")
        distinct_df = statements.select(
            result_id(), make_valid_utf8("statement").alias("statement")
        ).distinct()
        with scratch_scope():
            batch_df = materialize(distinct_df, "statements")
            with self.sharing(_find_views_to_materialize(batch_df)):
                pending_rows = batch_df.toLocalIterator()
                while page := list(islice(pending_rows, _STATEMENTS_PER_PAGE)):
                    tasks = (partial(self._attempt, *row, results_path) for row in page)
                    outcomes = pa.Table.from_pylist(
                        run_concurrently(self.spark, *tasks, at_once=self._at_once),
                        _OUTCOME_SCHEMA,
                    )
                    self.spark.createDataFrame(outcomes).coalesce(1).write.parquet(
                        outcomes_path, mode="append"
                    )
        return self.spark.read.schema(from_arrow_schema(_OUTCOME_SCHEMA)).parquet(
            outcomes_path
        )

    def _attempt(self, identifier: str, statement: str, folder: str) -> dict:
        outcome = {"result_id": identifier, "statement": statement}
        try:
            result_df = self.query(statement)
        except (AccessDenied, PySparkException, Py4JJavaError) as validation_error:
            return outcome | {"error": str(validation_error).strip().partition("\n")[0]}
        try:
            with self._deadline():
                return outcome | write_result(result_df, folder, identifier)
        except (PySparkException, Py4JJavaError) as execution_error:
            if _is_transient_error(str(execution_error)):
                raise
            # The full message may contain data values, which must not leak into the audit log.
            condition_match = _ERROR_CONDITION_PATTERN.search(str(execution_error))
            return outcome | {
                "error": f"failed while running: {condition_match[0] if condition_match else 'see the Spark log'}"
            }

    @contextmanager
    def _deadline(self) -> Iterator[None]:
        """Cancel Spark jobs started by this thread once the time limit is exceeded."""
        sc = self.spark.sparkContext
        job_tag = uuid.uuid4().hex
        finished = threading.Event()

        def cancel_on_timeout() -> None:
            timeout_seconds = self._time_limit
            while not finished.wait(timeout_seconds):
                sc.cancelJobsWithTag(job_tag)
                # Retry the cancellation in case the statement was between two Spark jobs.
                timeout_seconds = 1.0

        sc.addJobTag(job_tag)
        threading.Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        finally:
            finished.set()
            sc.removeJobTag(job_tag)


def result_id() -> Column:
    """Return the SHA-256 hash of `statement`, used as the storage key for its result."""
    return sha2("statement", 256).alias("result_id")


def _find_views_to_materialize(batch_df: DataFrame) -> list[str]:
    """Return the views referenced often enough in a batch to materialize. This heuristic affects cost, not results."""
    reader_counts = batch_df.agg(
        *(count_if(lower("statement").contains(name)) for name in views.VIEW_COLUMNS)
    ).first()
    return [
        name
        for name, count in zip(views.VIEW_COLUMNS, reader_counts)
        if count >= MIN_READERS_TO_MATERIALIZE
    ]


def _is_transient_error(message: str) -> bool:
    """Return whether the message indicates a storage or cluster failure, meaning a retry may succeed."""
    return bool(
        _TRANSIENT_ERROR_PATTERN.search(message)
    ) and not _DATA_ERROR_PATTERN.search(message)


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the caller's runtime config but none of its temporary views or functions."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | _RESTRICTED_SESSION_CONF).items():
        session.conf.set(key, value)
    return session


def _reject_external_access(node: dict) -> dict:
    class_name = node.get("class") if isinstance(node.get("class"), str) else ""
    if _HOST_ACCESS_PATTERN.search(class_name):
        raise AccessDenied("a statement may not reach for files or host code")
    # The three reporting views have unqualified names; any relation resolved from a catalog has a qualifier.
    if class_name.endswith(".SubqueryAlias") and node["identifier"]["qualifier"]:
        raise AccessDenied(f"{node['identifier']['name']} is not a reporting view")
    return node
