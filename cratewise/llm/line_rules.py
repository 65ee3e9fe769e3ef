"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

Everything is computed per row with built-in Spark functions, so the texts are scanned once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from cratewise.llm.corpus import select_document_texts
from cratewise.llm.expressions import let, expand_struct

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|»›·•]| > "
_TERMINAL_PUNCTUATION_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*+\s*+\z"""
_INNER_PUNCTUATION_PATTERN = r"[.!?…؟।]\s|[。！？]"

# Site navigation link labels, matched against the whole line.
LINK_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
)

# Phrases commonly found in banners and footers.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "share this",
    "click here",
    "lorem ipsum",
)

LINE_REJECT_REASONS = (
    "navigation",
    "boilerplate",
    "symbols",
    "capitals",
    "punctuation",
)


@dataclass(frozen=True)
class LineRules:
    """Line-level thresholds, followed by document-level thresholds. Phrases and labels must be lowercase."""

    link_labels: tuple[str, ...] = LINK_LABELS
    menu_item_words: int = 4
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 200
    max_symbols_per_word: float = 0.5
    max_sentence_words: int = 60
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _count_word_chars(text: Column) -> Column:
    return length(regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]+", "")).cast(
        "long"
    )


def line_fault(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the first of `LINE_REJECT_REASONS` that applies to a line, or null if it passes.

    - navigation: only a link label, or three or more short items between menu separators;
    - boilerplate: a short line containing a banner or footer phrase;
    - symbols: too many of `#*$%&|<>` per word;
    - capitals: a run of uppercase letters and no lowercase or uncased letters;
    - punctuation: no terminal punctuation, and too few sentence boundaries to be truncated prose.
    """
    n_words = _count_matches(line, _WORD_PATTERN)
    n_separators = _count_matches(line, _MENU_SEPARATOR_PATTERN)
    is_short = length(line) <= rules.boilerplate_chars
    phrases = array(*map(lit, rules.boilerplate_phrases)).cast("array<string>")
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= (n_separators + 1) * rules.menu_item_words
    )
    reject_conditions = (
        is_menu
        | (is_short & lower(btrim(line, lit(" \t\r.:…«»<>"))).isin(*rules.link_labels)),
        is_short
        & let(
            lower(line),
            lambda lowercase_line: exists(
                phrases, lambda phrase: lowercase_line.contains(phrase)
            ),
        ),
        line.rlike(_SYMBOL_PATTERN)
        & (
            _count_matches(line, _SYMBOL_PATTERN) > n_words * rules.max_symbols_per_word
        ),
        ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}{4}"),
        ~line.rlike(_TERMINAL_PUNCTUATION_PATTERN)
        & (
            n_words
            > _count_matches(line, _INNER_PUNCTUATION_PATTERN)
            * rules.max_sentence_words
        ),
    )
    return coalesce(
        *(
            when(condition, reason)
            for reason, condition in zip(LINE_REJECT_REASONS, reject_conditions)
        )
    )


def count_repeated_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram of `ngram_size` words that occurs more than once.

    Each n-gram is encoded as a string suffixed with its position, so sorting makes equal n-grams adjacent.
    """

    def count_covered_words(ngrams: Column) -> Column:
        def matches_previous(i: Column) -> Column:
            return ngrams[i].startswith(
                concat(substring_index(ngrams[i - 1], " ", ngram_size), lit(" "))
            )

        def get_positions(ngram: Column) -> Column:
            return let(
                substring_index(ngram, " ", -1).cast("int"),
                lambda start: sequence(start, start + ngram_size - 1),
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(ngrams) - 1), matches_previous
        )
        covered_positions = transform(
            duplicate_indices,
            lambda i: concat(get_positions(ngrams[i - 1]), get_positions(ngrams[i])),
        )
        return size(array_distinct(flatten(covered_positions)))

    def encode_ngram(start: Column) -> Column:
        return concat_ws(
            " ",
            *(words[start + offset] for offset in range(ngram_size)),
            start.cast("string"),
        )

    sorted_ngrams = sort_array(
        transform(sequence(lit(0), size(words) - ngram_size), encode_ngram)
    )
    return when(
        size(words) > ngram_size, let(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _filter_and_summarize_lines(lines: Column, rules: LineRules) -> Column:
    def summarize(reject_reasons: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, i: reject_reasons[i].isNull())
        return struct(
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            *(
                (size(reject_reasons) - size(array_remove(reject_reasons, reason)))
                .cast("long")
                .alias(f"n_{reason}_lines")
                for reason in LINE_REJECT_REASONS
            ),
            array_join(array_distinct(valid_lines), "\n").alias("text"),
        )

    return let(transform(lines, lambda line: line_fault(line, rules)), summarize)


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove rejected, blank and duplicate lines, and flag the documents to keep.

    Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `n_lines`, a line count per reject reason, and `base_failed` (too few words, or too many repeated ones).
    Cleaning results: the remaining `text`, `lost_chars` (word characters removed) and `kept`, which is true if the
    base rules pass and at most `max_lost_percent` is removed. A null text has no words, so it fails the base rules.
    Input rows are read with `select_document_texts`.
    """
    original = col("original")
    nonblank_lines = F.filter(
        split(original, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    with_metrics = (
        select_document_texts(documents)
        .withColumnRenamed("text", "original")
        .select(
            "*",
            expand_struct(
                let(regexp_extract_all(original, lit(_WORD_PATTERN), 0), _word_counts)
            ),
        )
        .select(
            "*",
            expand_struct(
                let(
                    nonblank_lines,
                    lambda lines: _filter_and_summarize_lines(lines, rules),
                )
            ),
        )
        .withColumns(
            {
                "word_chars": _count_word_chars(original),
                "n_symbols": _count_matches(original, _SYMBOL_PATTERN).cast("long"),
            }
        )
        .withColumn("lost_chars", col("word_chars") - _count_word_chars(col("text")))
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    ).drop("original")
