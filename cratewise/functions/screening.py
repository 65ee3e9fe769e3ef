"""Regex-based validation of model-generated SQL statements, applied before they are parsed."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Keywords of statements that write data or change permissions.
BANNED_KEYWORDS = ("insert", "update", "delete", "drop", "alter", "grant", "truncate")

ACCEPTED = "accepted"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}_]"
_SINGLE_STATEMENT_PATTERN = rf"\A[^;]*+;*+{_WHITESPACE_PATTERN}*+\z"
_LEADING_SELECT_PATTERN = rf"(?i)\A{_WHITESPACE_PATTERN}*+select"
_BANNED_KEYWORD_PATTERN = rf"(?i)(?:\A|{_NON_WORD_PATTERN})(?:{'|'.join(BANNED_KEYWORDS)})(?:\z|{_NON_WORD_PATTERN})"


def screen_verdict(statement: Column) -> Column:
    """Classify a statement as `multiple_statements`, `not_select`, `banned_word` or `accepted`; null for null input.

    The check is deliberately conservative: matches inside string literals and comments also cause a rejection.
    """
    return (
        when(~statement.rlike(_SINGLE_STATEMENT_PATTERN), "multiple_statements")
        .when(~statement.rlike(_LEADING_SELECT_PATTERN), "not_select")
        .when(statement.rlike(_BANNED_KEYWORD_PATTERN), "banned_word")
        .when(statement.isNotNull(), ACCEPTED)
    )
