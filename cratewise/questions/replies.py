"""Send a model request for each row of a DataFrame and parse the replies."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cratewise import schemas
from cratewise.functions.json_text import extract_json_string
from cratewise.functions.screening import ACCEPTED, screen_verdict
from cratewise.operators.relational import explode_non_null
from cratewise.questions.models import (
    HTTP_OK,
    SQL_REPLAY_MODEL,
    Model,
    Request,
    Response,
)

# Retryable HTTP status codes.
TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})

# Maximum attempts per request. Local models have no rate limit to wait for, so they are not retried.
LOCAL_ATTEMPTS, HOSTED_ATTEMPTS = 1, 5

_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")
_CALL_SCHEMA = pa.schema(
    [("attempts", pa.int32()), ("status", pa.int32()), ("reply", pa.string())]
)
_SERIES_BATCH_SIZE = 256


def _sanitize_response(status: object, reply: object) -> Response:
    """Make a response safe to store. A body that is not valid text is escaped, and will not parse as JSON."""
    is_valid_status = isinstance(status, int) and abs(status) < 1 << 31
    is_valid_text = (
        reply is None or isinstance(reply, str) and not _SURROGATE_PATTERN.search(reply)
    )
    return status if is_valid_status else None, (
        reply if is_valid_text else f"unreadable: {reply!a}"
    )


def _call_model(model: Model, request: Request) -> dict:
    max_attempts = (
        LOCAL_ATTEMPTS if request.get("backend") == "local" else HOSTED_ATTEMPTS
    )
    attempts, status, reply = 0, None, None
    try:
        for status, reply in model(request):
            attempts += 1
            if attempts == max_attempts or status not in TRANSIENT_STATUSES:
                break
    except Exception as exc:
        # The model is user-supplied code, so record any exception on this row instead of failing the batch.
        attempts, status, reply = attempts + 1, None, repr(exc)
    return dict(zip(_CALL_SCHEMA.names, (attempts, *_sanitize_response(status, reply))))


def _extract_reply_text(status: Column, reply: Column, reply_key: str) -> Column:
    return when(status.eqNullSafe(HTTP_OK), extract_json_string(reply, reply_key))


def _classify_error(status: Column, reply: Column, text: Column) -> Column:
    return (
        when(~status.eqNullSafe(HTTP_OK), "unavailable")
        .when(coalesce(reply, lit("")) == "", "empty_reply")
        .when(text.isNull(), "bad_reply")
    )


def _parse_replies(calls: DataFrame, reply_key: str) -> DataFrame:
    """Parse each call's final `status` and `reply` into either a `text` or an `error`."""
    response_cols = col("status"), col("reply")
    return calls.withColumn(
        "text", _extract_reply_text(*response_cols, reply_key)
    ).withColumn("error", _classify_error(*response_cols, col("text")))


def deal(
    df: DataFrame, partition_cols: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition rows across the tasks that will call a model, and coerce string columns to valid UTF-8."""
    utf8_cols = {
        name: make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(utf8_cols).repartition(
        tasks or df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def ask(
    requests: DataFrame,
    model: Model,
    system_prompt: str,
    reply_key: str,
    keep: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Send each row's `message` to a model, retrying transient failures.

    Returns the `keep` columns, `attempts`, the last `status` and `reply`, and either the `text` under
    `reply_key` or an `error`: `unavailable`, `empty_reply` or `bad_reply`. The model is called every time
    the result is evaluated, so materialize it before reusing it.

    Runtime depends on call latency rather than data size, so rows are repartitioned by their `keep` columns
    into a fixed number of `tasks`, by default one per core.
    """
    common_fields = {"system_prompt": system_prompt, "reply_key": reply_key}
    keep = list(keep)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calls = pa.RecordBatch.from_pylist(
                [_call_model(model, row | common_fields) for row in batch.to_pylist()],
                _CALL_SCHEMA,
            )
            yield pa.record_batch(
                batch.select(keep).columns + calls.columns,
                names=keep + _CALL_SCHEMA.names,
            )

    repartitioned = deal(requests, keep, tasks)
    output_schema = schemas.extend_schema(
        repartitioned.select(*keep).schema,
        attempts=schemas.INT,
        status=schemas.INT,
        reply=schemas.TEXT,
    )
    return _parse_replies(
        repartitioned.mapInArrow(process_batches, output_schema), reply_key
    )


def request_in_series(
    bundles: DataFrame,
    unpack: Callable[[dict], Iterable[tuple[dict, Iterable[dict]]]],
    metadata_schema: StructType,
    model: Model,
    system_prompt: str,
    reply_key: str,
) -> DataFrame:
    """Like `ask`, but build requests inside the task that sends them, to avoid duplicating large shared texts.

    `unpack` expands a row of `bundles` into `(metadata, requests)` series, with metadata matching `metadata_schema`.
    Returns one row per series: the metadata columns and the ordered `replies`, each with a `text` or an `error`.
    """
    common_fields = {"system_prompt": system_prompt, "reply_key": reply_key}
    output_schema = to_arrow_schema(metadata_schema).append(
        pa.field("calls", pa.list_(pa.struct(_CALL_SCHEMA)))
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch.slice(i, 1).to_pylist()
        )
        series = (
            metadata
            | {
                "calls": [
                    _call_model(model, request | common_fields) for request in requests
                ]
            }
            for row in rows
            for metadata, requests in unpack(row)
        )
        while output_rows := list(islice(series, _SERIES_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(output_rows, output_schema)

    parsed_calls = transform(
        "calls",
        lambda call: call.withField(
            "text", _extract_reply_text(call.status, call.reply, reply_key)
        ),
    )
    replies = transform(
        parsed_calls,
        lambda call: call.withField(
            "error", _classify_error(call.status, call.reply, call.text)
        ),
    )
    return bundles.mapInArrow(process_batches, from_arrow_schema(output_schema)).select(
        *metadata_schema.names, replies.alias("replies")
    )


def _validate_statements(replies: DataFrame) -> DataFrame:
    verdict = coalesce("error", screen_verdict(col("statement")))
    return replies.withColumnRenamed("text", "statement").withColumn("verdict", verdict)


def request_sql(
    questions: DataFrame,
    model: Model,
    system_prompt: str,
    keep: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Request a SQL `statement` for each `question`. `verdict` holds the request error or the validation result."""
    return _validate_statements(
        ask(
            questions.withColumn("message", col("question")),
            model,
            system_prompt,
            "sql",
            keep,
            tasks,
        )
    )


def replay_recorded_statements(runs: DataFrame) -> DataFrame:
    """Add the `statement` and `verdict` that `request_sql` would return for each recorded run, without a Python UDF."""
    max_attempts = when(col("backend") == "local", LOCAL_ATTEMPTS).otherwise(
        HOSTED_ATTEMPTS
    )
    attempted_statuses = F.slice(SQL_REPLAY_MODEL.statuses, 1, max_attempts)
    terminal_statuses = F.filter(
        attempted_statuses,
        lambda status: ~status.isin(*TRANSIENT_STATUSES).eqNullSafe(True),
    )
    calls = runs.withColumns(
        {"status": get(terminal_statuses, 0), "reply": col(SQL_REPLAY_MODEL.reply)}
    )
    return _validate_statements(_parse_replies(calls, "sql"))


def is_accepted() -> Column:
    """Return whether a row's `verdict` allows its statement to run."""
    return col("verdict") == ACCEPTED


def extract_logged_statements(runs: DataFrame, *keep: str) -> DataFrame:
    """Extract the `statement` from each run's logged reply, regardless of status, and add its validation `verdict`."""
    return (
        runs.select(
            *keep,
            explode_non_null(extract_json_string(col("sql_reply"), "sql")).alias(
                "statement"
            ),
        )
        .distinct()
        .withColumn("verdict", screen_verdict(col("statement")))
    )
