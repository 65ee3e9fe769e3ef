"""Model prompts: view schemas, output rules and the enum values present in the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from cratewise.operators.relational import union_all
from cratewise.operators.views import (
    VIEW_COLUMNS,
    DELIVERIES_VIEW,
    SALES_VIEW,
    STORAGE_VIEW,
)

# Columns whose distinct values are listed in the prompt, mapped to their source view.
ENUM_COLUMNS = {
    "category": SALES_VIEW,
    "channel": SALES_VIEW,
    "region": DELIVERIES_VIEW,
}
MAX_ENUM_VALUES = 20

_GRAIN_DESCRIPTIONS = {
    SALES_VIEW: "One row is one order line. Its revenue, cost and margin are ready to sum, in ringgit.",
    DELIVERIES_VIEW: "One row is one delivery. on_time is a boolean, null until arrival; temp_excursion is a boolean.",
    STORAGE_VIEW: "One row is one product held in storage on one day. Its daily_cost is ready to sum.",
}

_SQL_PROMPT_RULES = """\
You turn a fresh-produce distributor's business questions into Spark SQL.
Reply with a JSON object whose "sql" key holds exactly one read-only SELECT statement.

- Begin with SELECT. Use subqueries rather than WITH, and add no comments.
- Name every output column with a descriptive snake_case alias.
- Round money to 2 decimal places.
- Give percentages as the fraction times 100, rounded to 1 decimal place.
- For a superlative such as best, worst or top, return the full ranking and not just its first row.
- Where the values of a text column are not listed below, match a substring with ILIKE '%text%'
  instead of guessing an exact value.
- Use DISTINCT to count or list different things, because names repeat on many rows.
- The views differ in what a row is. Aggregate each in a subquery before joining it to another.

These three views are all that can be read:
"""

NARRATOR_PROMPT = """\
You put a query result into words for the staff of a fresh-produce distributor.
Reply with a JSON object whose "answer" key holds no more than two plain sentences, without markup.

- Use only figures that stand in the result, exactly as they stand there. Do no arithmetic or rounding.
- You see nothing but this result, so claim no trends or causes.
- Say so if the result does not answer the question.
- An empty result or a zero count shows only that the filter matched nothing. Say that, and name the filter.
"""


def get_enum_domains(
    views: Mapping[str, DataFrame],
    columns: Mapping[str, str] = ENUM_COLUMNS,
    limit: int = MAX_ENUM_VALUES,
) -> DataFrame:
    """Return each column's distinct values. Columns with more than `limit` values are omitted, not truncated."""
    unpivoted = union_all(
        views[view].unpivot(
            [],
            [name for name in columns if columns[name] == view],
            "column_name",
            "value",
        )
        for view in dict.fromkeys(columns.values())
    )
    # Collecting limit + 1 values is enough to detect that a column exceeds the limit.
    rank = row_number().over(Window.partitionBy("column_name").orderBy("value"))
    distinct_values = (
        unpivoted.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= limit + 1)
        .groupBy("column_name")
        .agg(sort_array(collect_list("value")).alias("values"))
    )
    view_column_pairs = [struct(lit(view), lit(name)) for name, view in columns.items()]
    values = coalesce("values", array())
    return (
        unpivoted.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*view_column_pairs)).alias("view_name", "column_name"))
        .join(distinct_values, "column_name", "left")
        .select(
            "view_name",
            "column_name",
            array_size(values).alias("value_count"),
            array_join(values, ", ").alias("allowed_values"),
        )
        .filter(col("value_count") <= limit)
    )


def allowed_lines(views: Mapping[str, DataFrame]) -> str:
    """Format `get_enum_domains` as prompt lines. It returns at most three small rows, so it is safe to collect."""
    lines = {
        row.column_name: f"{row.view_name}.{row.column_name} is one of exactly: {row.allowed_values}"
        for row in get_enum_domains(views).collect()
    }
    return "\n".join(lines[name] for name in ENUM_COLUMNS if name in lines)


def system_prompt(enum_lines: str = "") -> str:
    """Build the SQL generation prompt, ending with `enum_lines` (the output of `allowed_lines`)."""
    view_descriptions = "".join(
        f"\n{name}({', '.join(VIEW_COLUMNS[name])})\n{grain}\n"
        for name, grain in _GRAIN_DESCRIPTIONS.items()
    )
    return f"{_SQL_PROMPT_RULES}{view_descriptions}\n{enum_lines}"


def live_prompt(views: Mapping[str, DataFrame]) -> str:
    """Build the `system_prompt` with the views' current enum values."""
    return system_prompt(allowed_lines(views))


def with_prompts(questions: DataFrame, views: Mapping[str, DataFrame]) -> DataFrame:
    """Add the `allowed_lines` and `system_prompt` columns, computed once for all questions."""
    enum_lines = allowed_lines(views)
    return questions.withColumns(
        {
            "allowed_lines": lit(enum_lines),
            "system_prompt": lit(system_prompt(enum_lines)),
        }
    )
