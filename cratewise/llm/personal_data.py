"""Detect and redact PII and the terms that could re-identify it (based on Sánchez and Batet, JASIST 2016).

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers. Document
frequencies across the corpus then measure how much a term t reveals about an entity c:

    disclosure = PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c),

which is 1 if t occurs only in documents with c, and 0 if the two are independent. A term that reaches the disclosure
threshold is generalised to its prefix, or redacted entirely if the prefix also reaches the threshold.

Only built-in Spark functions are used, and entity detection is linear in the length of a text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    left,
    length,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from cratewise.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    deduplicate_by_id,
    to_valid_utf8,
    settled,
)
from cratewise.llm.expressions import TERM_CHAR_PATTERN, let, extract_terms
from cratewise.operators.relational import prepare_for_skew_join
from cratewise.sources.scratch import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_MOST_BROADCAST_TERMS = 200_000
_BYTES_PER_SPAN = 256
_BYTES_PER_TERM = 64
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, replacement string>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses an entity.

    A term co-occurs with an entity if a document contains both, at any distance. It is risky if its disclosure is at
    least `threshold` and the pair occurs in at least `min_support` documents with distinct wording, which guards
    against coincidences and duplicate documents. Identifiers (terms with a digit and at least `identifier_chars`
    characters) are unlikely to co-occur by chance, so they need only one supporting document.

    Risky terms are replaced in the documents that mention their entity, or in all documents if `everywhere` is set.
    A generalised term keeps its first `general_chars` characters.
    """

    threshold: float = 0.9
    min_support: int = 3
    identifier_chars: int = 8
    general_chars: int = 3
    everywhere: bool = False


class _PiiDetector(NamedTuple):
    """A regex, a validator for its matches, and a normaliser that maps a match to its canonical entity value."""

    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (1 + index % 2),
            lambda n: when(n > 9, n - 9).otherwise(n),
        )

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight),
        lit(0),
        lambda acc, digit: acc + digit,
    )
    return length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


# Lookbehinds and possessive quantifiers do not change the matches; they avoid quadratic time and stack overflows on long runs.
PII_DETECTORS = {
    "email": _PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _PiiDetector(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4, lower
    ),
    "card": _PiiDetector(
        r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_valid_card_number, _extract_digits
    ),
    "phone": _PiiDetector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
}


def _find_matches(text: Column, kind: str, pattern: Column) -> Column:
    """Return the regex matches, each with its end offset relative to the end of the previous match."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        def build_match_struct(value: Column, index: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (length(gaps[index]) + length(value)).alias("chars"),
                (octet_length(gaps[index]) + octet_length(value)).alias("bytes"),
            )

        return transform(values, build_match_struct)

    def add_relative_offsets(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_match_structs(values, gaps),
        )

    return let(regexp_extract_all(text, pattern, 0), add_relative_offsets)


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    """Add code point offsets (`start`, `end`) and byte offsets (`first_byte`, `end_byte`) to `_find_matches` rows."""
    cumulative_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_offsets = matches.withColumns(
        {
            "end": F.sum("chars").over(cumulative_window),
            "end_byte": F.sum("bytes").over(cumulative_window),
        }
    )
    start_columns = {
        "start": col("end") - length("value"),
        "first_byte": col("end_byte") - octet_length("value"),
    }
    return with_end_offsets.withColumns(start_columns).drop("number", "chars", "bytes")


def _dispatch_by_kind(build_expr: Callable[[_PiiDetector], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == name, build_expr(detector))
            for name, detector in PII_DETECTORS.items()
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return the valid matches of all PII detectors, each with its normalised `entity` key."""
    matches = concat(
        *(
            _find_matches(col("text"), name, lit(detector.pattern))
            for name, detector in PII_DETECTORS.items()
        )
    )
    value = col("value")
    valid_matches = _add_match_offsets(texts.select("doc_id", inline(matches))).filter(
        _dispatch_by_kind(lambda detector: detector.is_valid(value))
    )
    return valid_matches.withColumn(
        "entity",
        concat_ws(
            ":", "kind", _dispatch_by_kind(lambda detector: detector.identity(value))
        ),
    )


def _generalise_term(term: Column, chars: int) -> Column:
    return concat(left(term, lit(chars)), lit("*"))


def _extract_vocabulary(text: Column | str, chars: int) -> Column:
    """Return the distinct terms of a text and their generalisations."""
    return let(
        array_distinct(extract_terms(text)),
        lambda terms: concat(
            terms,
            array_distinct(
                transform(terms, lambda term: _generalise_term(term, chars))
            ),
        ),
    )


def _prefilter_by_term(doc_terms: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Semi-join on `term` to reduce later shuffles, or return all rows if `target_terms` is too large to broadcast."""
    can_broadcast = target_terms.count() <= _MOST_BROADCAST_TERMS
    return (
        doc_terms.join(broadcast(target_terms.select("term")), "term", "left_semi")
        if can_broadcast
        else doc_terms
    )


def _holders(texts: DataFrame, target_terms: DataFrame, chars: int) -> DataFrame:
    """Return (`doc_id`, `term`) rows for `target_terms`. The result may also include other terms."""
    return _prefilter_by_term(
        texts.select(
            "doc_id", explode(_extract_vocabulary("text", chars)).alias("term")
        ),
        target_terms,
    )


def _get_entity_documents(mentions: DataFrame) -> DataFrame:
    """Return rows of `doc_id`, `entity` and `with_entity` (the entity's document frequency).

    Entities that occur in exactly the same documents have the same risky terms, so only one representative is kept.
    This way a list of thousands of addresses is joined to its terms once. Document sets are compared by 128-bit digest.
    """
    doc_entities = mentions.select("doc_id", "entity").distinct()
    digest = array(*(bit_xor(xxhash64(lit(seed), "doc_id")) for seed in range(2)))
    entities = doc_entities.groupBy("entity").agg(
        count("*").alias("with_entity"), digest.alias("documents")
    )
    representatives = entities.groupBy("with_entity", "documents").agg(
        F.min("entity").alias("entity")
    )
    return doc_entities.join(representatives.drop("documents"), "entity")


def _has_min_support(documents: str, policy: DisclosurePolicy) -> Column:
    """Check whether the count in the `documents` column reaches `min_support`. Identifier terms always pass."""
    is_identifier = (length("term") >= policy.identifier_chars) & col("term").rlike(
        "[0-9]"
    )
    return (col(documents) >= policy.min_support) | is_identifier


def _max_document_frequency(
    inverse_entity_freq: Column, policy: DisclosurePolicy
) -> Column:
    """Return an upper bound on a risky term's document frequency, given at most `with_entity` co-occurrences."""
    return ceil(col("with_entity") * F.pow(inverse_entity_freq, 1.0 - policy.threshold))


class _MentionTables(NamedTuple):
    """Materialized tables, by `doc_id`, for documents that mention an entity. `with_term` counts only those documents."""

    entities: DataFrame
    texts: DataFrame
    rare_terms: DataFrame


def _build_mention_tables(
    texts: DataFrame,
    mentions: DataFrame,
    inverse_entity_freq: Column,
    policy: DisclosurePolicy,
) -> _MentionTables:
    """Materialize the documents that mention an entity, and their terms that meet the frequency and support limits."""
    entities = materialize(_get_entity_documents(mentions), "entities")
    max_entity_freq_by_doc = entities.groupBy("doc_id").agg(
        F.max("with_entity").alias("most_shared")
    )
    texts = materialize(
        texts.join(broadcast_if_small(max_entity_freq_by_doc), "doc_id"),
        "mentioning-texts",
    )
    doc_terms = texts.select(
        "doc_id",
        "most_shared",
        explode(_extract_vocabulary("text", policy.general_chars)).alias("term"),
    )
    term_counts = doc_terms.groupBy("term").agg(count("*").alias("with_term"))
    may_disclose = col("with_term") <= (
        entities.agg(
            F.max(_max_document_frequency(inverse_entity_freq, policy))
        ).first()[0]
        or 0
    )
    term_counts = materialize(
        term_counts.filter(may_disclose & _has_min_support("with_term", policy)),
        "rare-terms",
    )
    rare_terms = (
        doc_terms.filter(_has_min_support("most_shared", policy))
        .join(
            broadcast_if_small(term_counts, octet_length("term") + _BYTES_PER_TERM),
            "term",
        )
        .select("doc_id", "term", "with_term")
    )
    return _MentionTables(
        entities, texts.drop("most_shared"), materialize(rare_terms, "held-rare-terms")
    )


def _find_supported_pairs(
    mention_tables: _MentionTables,
    inverse_entity_freq: Column,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return the (`entity`, rare `term`) pairs that meet minimum support, with their co-occurrence count `with_both`.

    Pairs are generated by joining deduplicated documents on `doc_id` and then aggregated by entity and term, which
    spreads a frequent entity across all tasks and avoids skew.
    """
    content_hashes = mention_tables.texts.select(
        "doc_id", xxhash64(extract_terms("text")).alias("wording")
    )
    deduplicated_entity_docs = (
        mention_tables.entities.join(content_hashes, "doc_id")
        .groupBy("entity", "with_entity", "wording")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    # Force a sort-merge join: the terms compress so well that Spark would otherwise broadcast millions of rows.
    return (
        mention_tables.rare_terms.hint("merge")
        .join(deduplicated_entity_docs, "doc_id")
        .filter(
            (col("with_term") <= _max_document_frequency(inverse_entity_freq, policy))
            & _has_min_support("with_entity", policy)
        )
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), count("*").alias("wordings"))
        .filter(_has_min_support("wordings", policy))
    )


def _find_risky_terms(
    texts: DataFrame,
    mention_tables: _MentionTables,
    inverse_entity_freq: Column,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Pair each risky `term` or generalisation with each `entity` from `_get_entity_documents` that it discloses.

    Texts without an entity can only increase `with_term`, which lowers the disclosure score. Pairs are therefore scored
    without those texts first, and only the remaining candidates are counted over the whole corpus and rescored.
    """
    information_content = log(inverse_entity_freq)
    pmi = information_content + log(col("with_both") / col("with_term"))
    is_risky = try_divide(pmi, information_content) >= policy.threshold

    candidate_pairs = _find_supported_pairs(
        mention_tables, inverse_entity_freq, policy
    ).filter(is_risky)
    candidate_pairs = materialize(
        candidate_pairs.select("entity", "term", "with_entity", "with_both"),
        "suspect-pairs",
    )
    candidate_terms = materialize(
        candidate_pairs.select("term").distinct(), "wanted-terms"
    )
    corpus_term_counts = (
        _holders(texts, candidate_terms, policy.general_chars)
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    return (
        candidate_pairs.join(corpus_term_counts, "term")
        .filter(is_risky)
        .select("entity", "term")
    )


def _find_risky_term_spans(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each occurrence of a risky term with its `replacement`."""
    inverse_entity_freq = texts.count() / col("with_entity")
    mention_tables = _build_mention_tables(texts, mentions, inverse_entity_freq, policy)
    risky_terms = materialize(
        _find_risky_terms(texts, mention_tables, inverse_entity_freq, policy),
        "risky-terms",
    )
    if policy.everywhere:
        doc_terms = _holders(texts, risky_terms, policy.general_chars).join(
            risky_terms, "term"
        )
    else:
        texts = mention_tables.texts
        doc_terms = _prefilter_by_term(mention_tables.rare_terms, risky_terms)
        doc_terms = doc_terms.join(risky_terms, "term").join(
            mentions, ["doc_id", "entity"], "left_semi"
        )
    doc_terms = materialize(doc_terms.select("doc_id", "term").distinct(), "held-terms")

    is_generalised = col("term").endswith("*")
    search_terms = (
        doc_terms.filter(~is_generalised)
        .groupBy("doc_id")
        .agg(array_join(collect_list("term"), "|").alias("terms"))
    )
    search_terms = broadcast_if_small(
        materialize(search_terms, "sought-terms"),
        octet_length("terms") + _BYTES_PER_TERM,
    )
    pattern = concat(
        lit(f"(?iu)(?<!{TERM_CHAR_PATTERN})(?:"),
        "terms",
        lit(f")(?!{TERM_CHAR_PATTERN})"),
    )
    matches = _add_match_offsets(
        texts.join(search_terms, "doc_id").select(
            "doc_id", inline(_find_matches(col("text"), TERM_KIND, pattern))
        )
    )
    can_generalise = col("still_risky").isNull() & (
        length("value") > policy.general_chars
    )
    return (
        matches.withColumn(
            "term", _generalise_term(lower("value"), policy.general_chars)
        )
        .join(
            doc_terms.filter(is_generalised).withColumn("still_risky", lit(True)),
            ["doc_id", "term"],
            "left",
        )
        .withColumn(
            "replacement",
            when(can_generalise, col("term")).otherwise(REDACTION_PLACEHOLDER),
        )
    )


@settled
def _findings(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each affected document's ordered `spans` and its `cuts` (the byte range kept before each replacement)."""
    mentions = materialize(_extract_mentions(texts), "mentions")
    entity_spans = mentions.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    spans = entity_spans.unionByName(
        _find_risky_term_spans(texts, mentions, policy), allowMissingColumns=True
    )
    span_window = Window.partitionBy("doc_id").orderBy(
        "start", array_position(lit([*PII_DETECTORS, TERM_KIND]), col("kind"))
    )
    previous_max_end = zeroifnull(
        F.max("end_byte").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    ordered_spans = spans.withColumns(
        {"place": row_number().over(span_window), "covered": previous_max_end}
    )
    prefix_leaks_entity = (col("first_byte") < col("covered")) | (
        lead("start").over(span_window)
        < col("start") + least(length("value"), lit(policy.general_chars))
    )
    replacement = when(
        (col("kind") == TERM_KIND) & prefix_leaks_entity, REDACTION_PLACEHOLDER
    ).otherwise(col("replacement"))
    ordered_spans = ordered_spans.withColumn("replacement", replacement)
    extends_coverage = col("end_byte") > col("covered")

    def collect_sorted(condition: Column, *fields: str) -> Column:
        entry = when(condition, struct("place", struct(*fields).alias("entry")))
        return sort_array(collect_list(entry))["entry"]

    return ordered_spans.groupBy("doc_id").agg(
        collect_sorted(
            extends_coverage | (col("kind") != TERM_KIND),
            "kind",
            "start",
            "end",
            "replacement",
        ).alias("spans"),
        collect_sorted(
            extends_coverage, "covered", "first_byte", "end_byte", "replacement"
        ).alias("cuts"),
    )


def _join_redactions(
    rows: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    return rows.join(
        broadcast_if_small(_findings(texts, policy), size("spans") * _BYTES_PER_SPAN),
        "doc_id",
        "left",
    )


def _apply_redactions(text: Column, cuts: Column) -> Column:
    """Apply the replacements in `cuts` to the text. Slices by byte offset, since character indexing takes linear time."""

    def build_redacted_text(text_bytes: Column) -> Column:
        def build_segment(cut: Column) -> Column:
            preceding_bytes = text_bytes.substr(
                cut["covered"] + 1, greatest(cut["first_byte"] - cut["covered"], lit(0))
            )
            return concat(preceding_bytes.cast("string"), cut["replacement"])

        trailing_bytes = text_bytes.substr(
            element_at(cuts, -1)["end_byte"] + 1, length(text_bytes).cast("long")
        )
        return concat_ws(
            "", transform(cuts, build_segment), trailing_bytes.cast("string")
        )

    return when(cuts.isNull(), text).otherwise(
        let(to_valid_utf8(text).cast("binary"), build_redacted_text)
    )


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Detect PII and return `doc_id`, `spans` and the redacted `text` for each document.

    A span has a `kind` (a key of `PII_DETECTORS`, or `term`), `start` and exclusive `end` in code points, and a
    `replacement`. Spans are sorted by start, then by kind in that order. Each kind is matched left to right without
    overlaps, and a match that fails validation is dropped without a retry. Spans of different kinds may overlap, but
    a term inside an entity is omitted. A null text is treated as empty and has no spans. Input rows are read with
    `select_document_texts`.
    """
    texts = select_document_texts(documents)
    return _join_redactions(texts, texts, policy).select(
        "doc_id",
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans"),
        _apply_redactions(col("text"), col("cuts")).alias("text"),
    )


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact each document's `text`, preserving all other columns. Texts without spans are left unchanged."""
    rows = deduplicate_by_id(documents).select("doc_id", struct("*").alias("row"))
    joined = _join_redactions(rows, select_document_texts(documents), policy)
    redacted_row = col("row").withField(
        "text", _apply_redactions(col("row.text"), col("cuts"))
    )
    return joined.select(redacted_row.alias("row")).select("row.*")
