"""Detect logged statements that ran without error but returned a wrong answer.

Regex patterns identify candidates from the SQL text, which are then verified against the data in the views. The
patterns only cover the simple SQL forms that models generate; a statement that is not flagged may still be wrong.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    format_string,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    trim,
    upper,
    when,
    zip_with,
)

from cratewise.operators.relational import prepare_for_skew_join, union_all
from cratewise.operators.views import VIEW_COLUMNS
from cratewise.sources.scratch import materialize

_RECORD_COLUMNS = ("id", "asked_at", "model", "question", "generated_sql")
_LABEL_COLUMNS = (
    "channel",
    "region",
    "city",
    "category",
    "product_name",
    "brand",
    "route",
    "month_name",
)

# Maps a noun or stem in a question about distinct values to the column it refers to.
_NOUN_TO_COLUMN = {
    "product": "product_name",
    "fruit": "product_name",
    "item": "product_name",
    "kinds": "product_name",
    "types": "product_name",
    "varieties": "product_name",
    "brand": "brand",
    "categor": "category",
    "channel": "channel",
    "cit": "city",
    "order": "order_id",
    "region": "region",
    "route": "route",
}

# Normalizations that a filter may apply to a column before comparing it.
_NORMALIZERS = {
    "": lambda value: value,
    "lower": lower,
    "upper": upper,
    "trim": trim,
    "lower trim": lambda value: lower(trim(value)),
    "trim upper": lambda value: upper(trim(value)),
}

_LITERAL_PATTERN = r"'(?:[^']++|'')*+'"
_VIEW_PATTERN = rf"\b({'|'.join(VIEW_COLUMNS)})\b"
_QUALIFIER_PATTERN = r"(?:\w+\.)?"
_LABEL_PATTERN = rf"{_QUALIFIER_PATTERN}(?:{'|'.join(_LABEL_COLUMNS)})\b"
_NORMALIZED_LABEL_PATTERN = (
    rf"(?:(?:lower|upper|trim)\s*\(\s*)++{_LABEL_PATTERN}(?:\s*\)){{1,2}}"
)
_EXACT_FILTER_PATTERN = rf"(?i)\b(?:{_NORMALIZED_LABEL_PATTERN}|{_LABEL_PATTERN})\s*(?:=\s*{_LITERAL_PATTERN}|in\s*\((?:\s*{_LITERAL_PATTERN}\s*,?)++\))"
_DISTINCT_QUESTION_PATTERN = rf"\b(?:(?:different|distinct|unique)\s+(?:\w+\s+){{0,2}}?|(?=kinds|types|varieties))({'|'.join(_NOUN_TO_COLUMN)})"
_NON_DISTINCT_AGG_PATTERN = (
    rf"\b(?:count|string_agg|listagg|array_agg|collect_list)\s*\(\s*{_QUALIFIER_PATTERN}"
    rf"(\*|1|order_id|product_id|{'|'.join(_LABEL_COLUMNS)})\s*[,)]"
)
_DEDUPLICATION_PATTERN = r"\(\s*select\s+distinct\b|\bgroup\s+by\b[^()]*\)"
_GROUP_BY_PATTERN = r"(?s)\bgroup\s+by\b(.*?)(?:\b(?:having|order|limit)\b|\z)"
_JOIN_OPERATOR_PATTERN = (
    r"(?:\s*,\s*|(?:\s+(?:natural|cross|inner|left|right|full|outer))*\s+join\s+)"
)
_DIRECT_JOIN_PATTERN = rf"{_VIEW_PATTERN}(?:\s+(?:as\s+)?(?!semi\b|anti\b)\w+)?{_JOIN_OPERATOR_PATTERN}{_VIEW_PATTERN}"
_EQUALITY_PATTERN = rf"\b(\w+)\s*=\s*{_QUALIFIER_PATTERN}(\w+)"
_ARGUMENT_PATTERN = r"(?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+"
_AGG_ARGUMENT_PATTERN = (
    rf"\b(?:sum|avg|count)\s*\((?!\s*distinct\b)({_ARGUMENT_PATTERN})"
)


def _normalize_sql() -> Column:
    """Lowercase the statement and empty its string literals, so that their contents are not matched as SQL."""
    return lower(regexp_replace("generated_sql", _LITERAL_PATTERN, "''"))


def _extract_all(text: Column | str, pattern: str, group: int) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _select_finding(df: DataFrame, finding: str, evidence: Column) -> DataFrame:
    return df.select(
        *_RECORD_COLUMNS, lit(finding).alias("finding"), evidence.alias("evidence")
    )


def _map_lookup(mapping: Mapping, key: Column) -> Column:
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))[key]


def _join_shape_metrics(
    candidates: DataFrame,
    shape_cols: Sequence[str],
    compute_metrics: Callable[..., DataFrame],
) -> DataFrame | None:
    """Join candidates to the one-row `compute_metrics` result for their `shape_cols`. Return None if there are none.

    A query shape consists only of view and column names, so its cardinality stays low regardless of log size.
    """
    dtypes = dict(candidates.dtypes)
    metric_dfs = [
        compute_metrics(*values).withColumns(
            {
                name: lit(value).cast(dtypes[name])
                for name, value in zip(shape_cols, values)
            }
        )
        for values in candidates.select(*shape_cols).distinct().collect()
    ]
    return (
        candidates.join(
            materialize(union_all(metric_dfs), "evidence"), list(shape_cols)
        )
        if metric_dfs
        else None
    )


def _get_field_values(views: Mapping[str, DataFrame], fields: set[str]) -> DataFrame:
    """Return each `field`, normalizer name (`fold`) and normalized `value`, with the views that contain it."""
    unpivoted = union_all(
        view.withColumn("view", lit(name)).unpivot("view", columns, "field", "cell")
        for name, view in views.items()
        if (columns := sorted(fields.intersection(view.columns)))
    )
    variants = [
        struct(lit(name).alias("fold"), normalize(col("cell")).alias("value"))
        for name, normalize in _NORMALIZERS.items()
    ]
    normalized = unpivoted.distinct().select("view", "field", inline(array(*variants)))
    return normalized.groupBy("field", "fold", "value").agg(
        collect_set("view").alias("held_by")
    )


def guessed_values(
    answers: DataFrame, views: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Find exact-match filters on a value that does not exist in any view the statement references."""
    literal = col("literal")
    filter_lhs = lower(
        regexp_extract("filter", r"(?i)\A([^=']*?)\s*(?:=|\bin\s*\()", 1)
    )
    candidates = (
        answers.withColumn(
            "filter", explode(_extract_all("generated_sql", _EXACT_FILTER_PATTERN, 0))
        )
        .withColumn("literal", explode(_extract_all("filter", _LITERAL_PATTERN, 0)))
        .withColumn("field", regexp_extract(filter_lhs, r"(\w+)\W*\z", 1))
        .withColumn(
            "fold",
            array_join(
                sort_array(array_distinct(_extract_all(filter_lhs, r"(\w+)\s*\(", 1))),
                " ",
            ),
        )
        .withColumn(
            "value",
            replace(literal.substr(lit(2), length(literal) - 2), lit("''"), lit("'")),
        )
        .filter(col("fold").isin(*_NORMALIZERS))
    )
    # Read only the view columns that at least one statement filters on.
    fields = {row.field for row in candidates.select("field").distinct().collect()}
    if not fields:
        return None
    value_exists = arrays_overlap(
        "held_by", _extract_all(_normalize_sql(), _VIEW_PATTERN, 1)
    ).eqNullSafe(True)
    unmatched = candidates.join(
        prepare_for_skew_join(_get_field_values(views, fields)),
        ["field", "fold", "value"],
        "left",
    ).filter(~value_exists)
    return _select_finding(
        unmatched,
        "guessed_value",
        format_string("no row has %s = %s", filter_lhs, literal),
    ).distinct()


def missing_distinct(
    answers: DataFrame, views: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Find statements that count or list a column with duplicates when the question asks for distinct values.

    A statement that groups by that column is already deduplicated and is not flagged.
    """

    def count_total_and_distinct(
        view: str, target_col: str, group_cols: list[str]
    ) -> DataFrame:
        distinct_count = count_distinct(struct(target_col, *group_cols))
        return (
            views[view]
            .dropna(subset=[target_col])
            .agg(count("*").alias("entries"), distinct_count.alias("different"))
        )

    question_noun = regexp_extract(lower("question"), _DISTINCT_QUESTION_PATTERN, 1)
    agg_argument = regexp_extract(_normalize_sql(), _NON_DISTINCT_AGG_PATTERN, 1)
    group_by_clause = regexp_extract(_normalize_sql(), _GROUP_BY_PATTERN, 1)
    select_list = regexp_replace(
        regexp_extract(_normalize_sql(), r"(?s)\bselect\b(.*?)\bfrom\b", 1),
        rf"\({_ARGUMENT_PATTERN}\)",
        "",
    )
    group_by_tokens = _extract_all(
        when(group_by_clause.rlike(r"\b(?:all|[0-9]+)\b"), select_list).otherwise(
            group_by_clause
        ),
        r"\w+",
        0,
    )
    view_cols = _map_lookup(VIEW_COLUMNS, col("view"))
    candidates = (
        answers.filter(
            col("question").rlike(
                r"(?i)\b(?:different|distinct|unique|kinds|types|varieties)\b"
            )
        )
        .filter((agg_argument != "") & ~_normalize_sql().rlike(_DEDUPLICATION_PATTERN))
        .withColumn("view", regexp_extract(_normalize_sql(), _VIEW_PATTERN, 1))
        .withColumn(
            "thing",
            when(
                agg_argument.isin("*", "1"), _map_lookup(_NOUN_TO_COLUMN, question_noun)
            ).otherwise(agg_argument),
        )
        .withColumn("groups", sort_array(array_intersect(group_by_tokens, view_cols)))
        .filter(array_contains(array_except(view_cols, "groups"), col("thing")))
    )
    if (
        with_metrics := _join_shape_metrics(
            candidates, ["view", "thing", "groups"], count_total_and_distinct
        )
    ) is None:
        return None
    evidence = format_string(
        "%s has %s on %d rows, but only %d differ",
        "view",
        "thing",
        "entries",
        "different",
    )
    return _select_finding(
        with_metrics.filter(col("entries") > col("different")),
        "missing_distinct",
        evidence,
    )


def _direct_joins(answers: DataFrame) -> DataFrame:
    """Return records that join two views directly, with the `left` and `right` views and join `keys` like `day=date`."""
    left_cols = _map_lookup(VIEW_COLUMNS, col("left"))
    right_cols = _map_lookup(VIEW_COLUMNS, col("right"))

    def format_join_key(left_key: Column, right_key: Column) -> Column:
        keys_exist = array_contains(left_cols, left_key) & array_contains(
            right_cols, right_key
        )
        return when(keys_exist, concat_ws("=", left_key, right_key))

    using_cols = _extract_all(
        regexp_extract(_normalize_sql(), r"\busing\s*\(([^)]*)\)", 1), r"\w+", 0
    )
    same_name_keys = when(_normalize_sql().rlike(r"\bnatural\b"), left_cols).otherwise(
        using_cols
    )
    operands = (
        concat(same_name_keys, _extract_all(_normalize_sql(), _EQUALITY_PATTERN, group))
        for group in (1, 2)
    )
    join_keys = zip_with(
        *operands,
        lambda lhs, rhs: coalesce(format_join_key(lhs, rhs), format_join_key(rhs, lhs)),
    )
    joined_views = {
        side: regexp_extract(_normalize_sql(), _DIRECT_JOIN_PATTERN, group)
        for side, group in (("left", 1), ("right", 2))
    }
    return (
        answers.withColumns(joined_views)
        .filter(col("left") != col("right"))
        .withColumn("keys", sort_array(array_distinct(array_compact(join_keys))))
    )


def inflating_joins(
    answers: DataFrame, views: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Find aggregates over a direct join of two views where join fan-out duplicates the aggregated view's rows."""

    def compute_fan_out(
        left_view: str, right_view: str, join_keys: list[str]
    ) -> DataFrame:
        """Compute the average fan-out of each side's matched rows from row counts per join key."""
        key_rows = union_all(
            views[name].select(
                *(col(key.split("=")[side]).alias(key) for key in join_keys),
                lit(side).alias("side"),
            )
            for side, name in enumerate((left_view, right_view))
        )
        left_count = col("lefts").cast("double")
        right_count = col("rights").cast("double")
        joined_count = F.sum(left_count * right_count)
        return (
            key_rows.groupBy(*join_keys)
            .agg(
                count_if(col("side") == 0).alias("lefts"),
                count_if(col("side") == 1).alias("rights"),
            )
            .filter(left_count * right_count > 0)
            .agg(
                (joined_count / F.sum(left_count)).alias("left_times"),
                (joined_count / F.sum(right_count)).alias("right_times"),
            )
        )

    if (
        with_metrics := _join_shape_metrics(
            _direct_joins(answers), ["left", "right", "keys"], compute_fan_out
        )
    ) is None:
        return None
    agg_tokens = _extract_all(
        array_join(_extract_all(_normalize_sql(), _AGG_ARGUMENT_PATTERN, 1), " "),
        r"\w+",
        0,
    )
    has_count_star = _normalize_sql().rlike(r"\bcount\s*\(\s*[*1]\s*\)")
    fan_out = greatest(
        when(
            arrays_overlap(agg_tokens, _map_lookup(VIEW_COLUMNS, col("left")))
            | has_count_star,
            col("left_times"),
        ),
        when(
            arrays_overlap(agg_tokens, _map_lookup(VIEW_COLUMNS, col("right"))),
            col("right_times"),
        ),
    )
    join_condition = when(size("keys") > 0, array_join("keys", ", ")).otherwise(
        "nothing"
    )
    template = "joining %s to %s on %s counts a row %.2f times on average"
    evidence = format_string(template, "left", "right", join_condition, fan_out)
    return _select_finding(with_metrics.filter(fan_out > 1), "inflating_join", evidence)


def detect_silent_errors(
    audit_log: DataFrame, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per issue detected in each successful audit record, with its `finding` and `evidence`."""
    answers = audit_log.filter(
        col("error").isNull() & col("generated_sql").isNotNull()
    ).select(*_RECORD_COLUMNS)
    findings = [
        detector(answers, views)
        for detector in (guessed_values, missing_distinct, inflating_joins)
    ]
    return union_all(
        [
            _select_finding(answers.limit(0), "", lit("")),
            *(df for df in findings if df is not None),
        ]
    )
