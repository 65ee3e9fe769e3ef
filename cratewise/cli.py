"""Run warehouse jobs and reports non-interactively. Failures are logged and exit with status 1."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from cratewise import schemas
from cratewise.calendars import Calendar
from cratewise.concurrency import MAX_CONCURRENCY
from cratewise.jobs import (
    answers,
    audit_log,
    embeddings,
    exports,
    imports,
    loads,
    logistics,
    predictions,
    run_log,
    summaries,
)
from cratewise.operators import sampling
from cratewise.plans.listing import PLANS
from cratewise.questions.models import (
    SQL_REPLAY_MODEL,
    ChatEndpoint,
    Model,
    plain_narrator,
)
from cratewise.search import catalogue
from cratewise.search.encoders import (
    DEFAULT_MODEL,
    Encoder,
    SentenceEncoder,
    spelling_encoder,
    with_embedding,
)
from cratewise.session import build_session
from cratewise.sources.warehouse import Warehouse, open_tables
from cratewise.streaming import logistics as logistics_streams
from cratewise.streaming import orders as order_streams
from cratewise.streaming import questions as question_streams
from cratewise.streaming.sink import read_file_stream

log = logging.getLogger("cratewise")

Args = argparse.Namespace
Option = tuple[str, dict[str, Any]]
Action = Callable[[Warehouse, Args], object]

_MAX_DISPLAY_ROWS = 50
_COMMANDS: dict[str, tuple[Action, tuple[Option, ...]]] = {}

# Streaming job name -> (function that starts the query, *source tables).
_STREAMS = {
    "import-orders": (order_streams.import_orders, "accounting_export"),
    "reject-counts": (order_streams.count_rejects, "accounting_export"),
    "daily-margin": (order_streams.daily_margin, "order_lines"),
    "unshipped-orders": (order_streams.unshipped_orders, "order_headers", "deliveries"),
    "route-windows": (logistics_streams.route_windows, "deliveries"),
    "stock-levels": (logistics_streams.stock_levels, "storage_costs"),
    "screen-questions": (question_streams.screen_questions, "question_runs"),
    "failure-episodes": (question_streams.failure_episodes, "query_audit"),
}
_RUNNING_TOTALS = {
    totals.name: totals
    for totals in (order_streams.REJECT_COUNTS, logistics_streams.STOCK_LEVELS)
}


def _option(name: str, help_text: str, **kwargs: Any) -> Option:
    return name, {"help": help_text, **kwargs}


def _command(name: str, *options: Option) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        _COMMANDS[name] = (action, options)
        return action

    return register


def _create_encoder(name: str) -> Encoder:
    return spelling_encoder if name == "spelling" else SentenceEncoder(name)


def _parse_utc_midnight(day: str) -> dt.datetime:
    return dt.datetime.combine(dt.date.fromisoformat(day), dt.time(), dt.UTC)


_EXPORT_OPTION = _option("export", "Parquet rows of the accounting export")
_OUTPUT_OPTION = _option(
    "--output",
    "a new folder for the whole result as Parquet; without it the first rows are shown",
)
_CALENDAR_OPTION = _option(
    "--calendar", "first and last day, as 2024-01-01/2025-12-31", type=Calendar.parse
)
_CUTOFF_OPTION = _option(
    "cutoff",
    "learn from before this day (UTC) and score the rest",
    type=_parse_utc_midnight,
)
_ENCODER_HELP = (
    "a sentence-transformers model, or 'spelling' for the encoder that needs none"
)
_MODEL_OPTIONS = (
    _option(
        "questions",
        "Parquet questions: run_id, asked_at, question, model, backend",
        nargs="?",
    ),
    _option(
        "--url",
        "a chat-completions URL; without it the questions' recorded responses are replayed",
    ),
    _option("--model", "the model to ask for at that URL", default=""),
    _option(
        "--key-variable", "the executors' environment variable that holds the API key"
    ),
    _option("--statement-seconds", "cancel any statement that runs longer", type=float),
    _option(
        "--statements-at-once",
        "how many statements run side by side",
        type=int,
        default=MAX_CONCURRENCY,
    ),
    _option(
        "--model-tasks",
        "how many tasks share the model calls; by default one for each core",
        type=int,
    ),
)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=100)


def _read_questions(spark: SparkSession, args: Args) -> DataFrame:
    """Read the questions table, overriding its `model` column when a live endpoint will answer them."""
    questions = _read(spark, args.questions, "question_runs")
    return questions.withColumn("model", lit(args.model)) if args.url else questions


def _build_limits(args: Args) -> answers.ExecutionLimits:
    return answers.ExecutionLimits(
        args.statement_seconds, args.statements_at_once, args.model_tasks
    )


def _print_answer(
    warehouse: Warehouse, run_id: int, max_rows: int = _MAX_DISPLAY_ROWS
) -> None:
    answer, result_df = answers.read_answer(warehouse.snapshot(), run_id)
    for name in ("question", "outcome", "statement", "error", "narration", "row_count"):
        if answer[name] is not None:
            print(f"{name}: {answer[name]}")
    if result_df is not None:
        result_df.show(max_rows, truncate=False)


def _create_model_client(args: Args) -> Model | None:
    if not (args.url or args.questions):
        raise ValueError(
            "give the --url of a model, or a table of questions with recorded responses"
        )
    return ChatEndpoint(args.url, args.model, args.key_variable) if args.url else None


@_command(
    "report",
    _option("name", "one of %(choices)s", choices=sorted(PLANS), metavar="name"),
    _OUTPUT_OPTION,
)
def _report(warehouse: Warehouse, args: Args) -> None:
    """Run a read-only report by name. Also works on a plain directory of Parquet tables."""
    _write_or_show(PLANS[args.name](warehouse.spark, warehouse.root), args.output)


@_command(
    "adopt",
    _option("source", "a folder of <table>.parquet files"),
    _option(
        "tables",
        "the tables to take over",
        nargs="+",
        choices=sorted(schemas.TABLES),
        metavar="table",
    ),
)
def _register_tables(warehouse: Warehouse, args: Args) -> None:
    """Register existing tables in the warehouse, preserving their keys and without copying their files."""
    loads.register_tables(
        warehouse, open_tables(warehouse.spark, args.source), *args.tables
    )


@_command(
    "load-dimensions",
    *(
        _option(name, f"the {name} feed, as Parquet or .csv")
        for name in schemas.DIMENSIONS
    ),
    _CALENDAR_OPTION,
)
def _load_dimensions(warehouse: Warehouse, args: Args) -> None:
    """Rebuild the dimension tables and the calendar from feeds, leaving the fact tables empty."""
    paths = [getattr(args, name) for name in schemas.DIMENSIONS]
    reader = warehouse.spark.read
    feeds = [
        (
            reader.csv(path, header=True, escape='"')
            if path.endswith(".csv")
            else reader.parquet(path)
        )
        for path in paths
    ]
    loads.load_dimensions(warehouse, *feeds, args.calendar)


@_command("load-calendar", _CALENDAR_OPTION)
def _load_calendar(warehouse: Warehouse, args: Args) -> None:
    """Set the date range that the warehouse covers."""
    loads.load_calendar(warehouse, args.calendar or Calendar())


@_command("import-orders", _EXPORT_OPTION)
def _import_orders(warehouse: Warehouse, args: Args) -> None:
    """Rebuild orders and order lines from the accounting export."""
    imports.import_orders(
        warehouse, _read(warehouse.spark, args.export, "accounting_export"), log.level
    )


@_command("import-workbooks", _option("folder", "a folder of .xlsx exports"))
def _import_workbooks(warehouse: Warehouse, args: Args) -> None:
    """Rebuild orders and order lines from Excel workbooks."""
    imports.import_workbooks(warehouse, args.folder, log_level=log.level)


@_command("upsert-orders", _EXPORT_OPTION)
def _upsert_orders(warehouse: Warehouse, args: Args) -> None:
    """Upsert the accounting export into the existing orders."""
    imports.upsert_orders(
        warehouse, _read(warehouse.spark, args.export, "accounting_export"), log.level
    )


@_command("append-orders", _EXPORT_OPTION)
def _append_orders(warehouse: Warehouse, args: Args) -> None:
    """Append orders from the accounting export with new surrogate keys."""
    imports.append_with_new_keys(
        warehouse, _read(warehouse.spark, args.export, "accounting_export"), log.level
    )


@_command(
    "append-logistics",
    _option("deliveries", "new deliveries, as Parquet"),
    _option("storage", "new storage rows"),
)
def _append_logistics(warehouse: Warehouse, args: Args) -> None:
    """Append a batch of deliveries and storage costs with new surrogate keys, and quarantine orphan rows."""
    deliveries = _read(warehouse.spark, args.deliveries, "deliveries")
    logistics.append_logistics(
        warehouse, deliveries, _read(warehouse.spark, args.storage, "storage_costs")
    )


@_command(
    "load-star-schema",
    _option("source", "a folder that holds the three dimensions and four facts"),
)
def _load_star_schema(warehouse: Warehouse, args: Args) -> None:
    """Atomically replace all tables, and quarantine rows that violate referential integrity."""
    loads.load_star_schema(warehouse, open_tables(warehouse.spark, args.source))


@_command("reload-facts", _option("source", "a folder that holds the four fact tables"))
def _reload_facts(warehouse: Warehouse, args: Args) -> None:
    """Atomically replace all four fact tables."""
    loads.reload_facts(warehouse, open_tables(warehouse.spark, args.source))


@_command(
    "refresh-sales",
    _option(
        "--since",
        "refresh only the months from this day on",
        type=dt.date.fromisoformat,
    ),
)
def _refresh_sales(warehouse: Warehouse, args: Args) -> None:
    """Refresh the monthly sales summary."""
    tables = warehouse.snapshot()
    new_sales = (
        tables["order_headers"].filter(col("order_date") >= args.since)
        if args.since
        else None
    )
    summaries.refresh_monthly_sales(warehouse, tables, new_sales)


@_command(
    "export-workbooks",
    _option("--messy", "mix the formats as clerks do", action="store_true"),
)
def _export_workbooks(warehouse: Warehouse, args: Args) -> None:
    """Export all order lines to monthly Excel workbooks and print the output directory."""
    published = exports.export_workbooks(
        warehouse, render=sampling.with_format_defects if args.messy else None
    )
    print(published.folder(exports.WORKBOOKS))


@_command(
    "embed-products",
    _option("--encoder", _ENCODER_HELP, type=_create_encoder, default=DEFAULT_MODEL),
    _option(
        "--missing", "only the products without a usable vector", action="store_true"
    ),
)
def _embed_products(warehouse: Warehouse, args: Args) -> None:
    """Generate embeddings from product descriptions."""
    (embeddings.embed_missing_products if args.missing else embeddings.embed_products)(
        warehouse, args.encoder
    )


@_command("normalize-embeddings")
def _normalize_embeddings(warehouse: Warehouse, _: Args) -> None:
    """Normalize stored product embeddings to unit length."""
    embeddings.normalize_embeddings(warehouse)


@_command("cluster-products", _option("--clusters", "how many", type=int, default=32))
def _cluster_products(warehouse: Warehouse, args: Args) -> None:
    """Cluster products by their embeddings."""
    embeddings.cluster_products(warehouse, args.clusters)


@_command("build-index")
def _build_index(warehouse: Warehouse, _: Args) -> None:
    """Build the approximate nearest neighbour index for product search."""
    embeddings.build_index(warehouse)


@_command(
    "search",
    _option(
        "searches",
        "Parquet searches: search_id, query_text and perhaps embedding",
        nargs="?",
    ),
    _option(
        "--text", "search for these texts instead, which needs --encoder", nargs="+"
    ),
    _option(
        "--results",
        "products for each search",
        type=int,
        default=catalogue.DEFAULT_TOP_K,
    ),
    _option(
        "--encoder",
        f"encode query_text with the products' encoder: {_ENCODER_HELP}",
        type=_create_encoder,
    ),
    _option(
        "--indexed",
        "use the index instead of scanning all products",
        action="store_true",
    ),
    _OUTPUT_OPTION,
)
def _search(warehouse: Warehouse, args: Args) -> None:
    """Find the nearest products for each search query."""
    tables = warehouse.snapshot()
    if args.searches:
        searches = _read(warehouse.spark, args.searches, "product_searches")
    elif args.text and args.encoder:
        searches = warehouse.spark.createDataFrame(
            enumerate(args.text, 1), "search_id bigint, query_text string"
        )
    else:
        raise ValueError("give a table of searches, or --text with --encoder")
    if args.encoder:
        searches = with_embedding(searches, col("query_text"), args.encoder)
    if args.indexed:
        hits = catalogue.join_product_details(
            embeddings.search_index(tables, searches, args.results), tables["products"]
        )
    else:
        hits = catalogue.search(searches, tables["products"], args.results)
    _write_or_show(hits.orderBy("search_id", "rank"), args.output)


@_command(
    "answer",
    *_MODEL_OPTIONS,
    _option("--ask", "ask these questions instead", nargs="+", default=[]),
    _OUTPUT_OPTION,
)
def _answer_questions(warehouse: Warehouse, args: Args) -> None:
    """Answer a table of questions, narrate the results and update the audit log."""
    client = _create_model_client(args)
    if args.questions:
        questions = _read_questions(warehouse.spark, args)
    else:
        questions = answers.create_questions(warehouse.snapshot(), args.ask, args.model)
    model = client or SQL_REPLAY_MODEL
    narrator = client or plain_narrator
    published = answers.answer_questions(
        warehouse, questions, model, narrator, _build_limits(args)
    )
    if args.questions or args.output:
        _write_or_show(
            published[answers.ANSWERS_TABLE].join(questions, "run_id", "left_semi"),
            args.output,
        )
    else:
        for question in questions.collect():
            _print_answer(warehouse, question["run_id"])


@_command(
    "show-answer",
    _option("run_id", "the run whose answer to show", type=int),
    _option("--rows", "how many rows to show", type=int, default=_MAX_DISPLAY_ROWS),
)
def _show_answer(warehouse: Warehouse, args: Args) -> None:
    """Show a run's SQL statement, narration and stored results without re-executing it."""
    _print_answer(warehouse, args.run_id, args.rows)


@_command("evaluate", *_MODEL_OPTIONS, _OUTPUT_OPTION)
def _evaluate(warehouse: Warehouse, args: Args) -> None:
    """Evaluate a model on questions with an eval_case (default: the built-in set). A low score does not fail the job."""
    model = _create_model_client(args) or SQL_REPLAY_MODEL
    if args.questions:
        questions = _read_questions(warehouse.spark, args)
    else:
        questions = answers.build_eval_questions(warehouse.snapshot(), args.model)
    published = answers.evaluate_answers(
        warehouse, questions, model, limits=_build_limits(args)
    )
    _write_or_show(published[answers.EVALUATION_TABLE], args.output)


@_command(
    "migrate-audit",
    _option("--roll-back", "return to the old layout", action="store_true"),
)
def _migrate_audit(warehouse: Warehouse, args: Args) -> None:
    """Migrate the audit log to the current schema."""
    (audit_log.roll_back if args.roll_back else audit_log.migrate)(warehouse)


@_command("score-breach-risk", _CUTOFF_OPTION)
def _score_breach_risk(warehouse: Warehouse, args: Args) -> None:
    """Train the breach risk model and score shipments from the cutoff onward."""
    predictions.score_breach_risk(warehouse, args.cutoff)


@_command("predict-delays", _CUTOFF_OPTION)
def _predict_delays(warehouse: Warehouse, args: Args) -> None:
    """Train the delay model and predict delays for shipments from the cutoff onward."""
    predictions.predict_delays(warehouse, args.cutoff)


@_command(
    "forecast-demand",
    _option("start", "the first day to forecast", type=dt.date.fromisoformat),
    _option("--days", "how many", type=int, default=28),
)
def _forecast_demand(warehouse: Warehouse, args: Args) -> None:
    """Forecast daily demand in cartons for each category."""
    predictions.forecast_demand(warehouse, args.start, args.days)


@_command(
    "stream",
    _option("job", "one of %(choices)s", choices=list(_STREAMS), metavar="job"),
    _option("inbox", "a folder in whose subfolder <table>/ Parquet files arrive"),
    _option(
        "--every",
        "keep running with this interval, such as '1 minute', instead of catching up once",
    ),
    _option("--files-per-batch", "at most this many files at a time", type=int),
)
def _run_stream(warehouse: Warehouse, args: Args) -> None:
    """Run a streaming job that updates a table as files arrive."""
    start_query, *tables = _STREAMS[args.job]
    streams = [
        read_file_stream(
            warehouse.spark, table, f"{args.inbox}/{table}", args.files_per_batch
        )
        for table in tables
    ]
    start_query(*streams, warehouse, args.every).awaitTermination()


@_command(
    "compact",
    _option("tables", "tables that grow by appending, such as quarantine", nargs="+"),
)
def _compact(warehouse: Warehouse, args: Args) -> None:
    """Compact the small files left by repeated appends into a few large files."""
    loads.compact(warehouse, *args.tables)


@_command(
    "show", _option("table", "a published table, such as file_verdicts"), _OUTPUT_OPTION
)
def _show_table(warehouse: Warehouse, args: Args) -> None:
    """Show or export a table from the latest snapshot."""
    tables = warehouse.snapshot()
    totals = _RUNNING_TOTALS.get(args.table)
    _write_or_show(totals.read(tables) if totals else tables[args.table], args.output)


@_command("show-log", _OUTPUT_OPTION)
def _show_log(warehouse: Warehouse, args: Args) -> None:
    """Show the import log, newest entries first."""
    _write_or_show(run_log.read_log(warehouse).orderBy(desc("logged_at")), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cratewise", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse folder")
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(args.log_level)
    try:
        action, _ = _COMMANDS[args.command]
        action(
            Warehouse(
                SparkSession.getActiveSession() or build_session(), args.warehouse
            ),
            args,
        )
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished", args.command)
    return 0
