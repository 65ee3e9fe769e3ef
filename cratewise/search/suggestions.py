"""Fuzzy matching of unmatched product names against the catalogue by trigram Jaccard similarity.

The search is exact. Trigrams are ordered from rare to common, and two names can reach the threshold only
if their prefixes share two trigrams (prefix filtering; Wang, Li and Feng, SIGMOD 2012). Names are therefore
joined on pairs of rare trigrams, so a common word such as `orange` generates no candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cratewise.functions.parsing import canonical_name
from cratewise.operators.relational import union_all
from cratewise.sources.scratch import materialize

MIN_SIMILARITY = 0.6

# Most typos leave a name at least this similar, and searching at this threshold is far cheaper.
_FIRST_PASS_SIMILARITY = 0.75

# The number of pairs grows quadratically with name length, so longer names are joined on single trigrams.
_MAX_PAIRED = 60
_SIMILARITY_EPSILON = 1e-9


def _extract_trigrams(name_col: str) -> Column:
    padded = concat(lit(" "), name_col, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?=(.[^ ].))"), 1))


def _aggregate_canonical_names(
    export_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return each canonical name in either table, with its export `row_count` and lowest `product_id`."""
    export_names_df = export_df.groupBy(col("product").alias("name")).agg(
        count("*").alias("row_count")
    )
    catalogue_names_df = products_df.select(
        col("product_name").alias("name"), "product_id"
    )
    return (
        union_all([export_names_df, catalogue_names_df])
        .groupBy(canonical_name(col("name")).alias("canon"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("product_id").alias("product_id"),
        )
    )


def _with_tokens(names_df: DataFrame) -> DataFrame:
    """Add `tokens` (trigram ids sorted by ascending catalogue frequency) and their 64-bit signature, `mask`.

    Null and empty names have no trigrams and are dropped.
    """
    trigrams_df = names_df.withColumn("trigram", explode(_extract_trigrams("canon")))
    trigram_code = conv(F.hex("trigram"), 16, 10).cast("bigint")
    # Canonical names use 37 distinct characters, so there are fewer than 50,000 trigrams to broadcast.
    vocabulary_df = trigrams_df.groupBy("trigram").agg(
        (shiftleft(count("product_id"), 24) + trigram_code).alias("token"),
        expr("shiftleft(1L, hash(trigram) & 63)").alias("bit"),
    )
    return (
        trigrams_df.join(broadcast(vocabulary_df), "trigram")
        .groupBy(*names_df.columns)
        .agg(
            sort_array(collect_list("token")).alias("tokens"),
            bit_or("bit").alias("mask"),
        )
    )


def _keys(
    names_df: DataFrame, threshold: Column, pairs: Column, singles: Column
) -> DataFrame:
    """Generate a join key for each token pair, or single token, in a name's prefix.

    The prefix is long enough that any match at `threshold` must share two of its tokens.
    """
    token_count = array_size("tokens")
    second_pos = col("second_at")
    prefix_length = least(
        token_count,
        token_count - ceil(threshold * token_count - _SIMILARITY_EPSILON) + 2,
    ).cast("int")
    return (
        names_df.select(
            "*",
            posexplode(F.slice("tokens", 1, prefix_length)).alias(
                "second_at", "second"
            ),
        )
        .withColumn(
            "first_at",
            explode(sequence(when(pairs, 0).otherwise(second_pos), second_pos)),
        )
        .filter(singles | (col("first_at") < second_pos))
        .withColumn("key", xxhash64(get("tokens", "first_at"), "second"))
        .withColumns({"size": token_count, "remaining": token_count - second_pos - 1})
    )


def _generate_candidates(
    unmatched_df: DataFrame,
    catalogue_df: DataFrame,
    threshold: Column,
    min_threshold: float,
) -> DataFrame:
    """Return name-product pairs that might reach the name's `floor`. No pair that reaches `threshold` is missed."""
    token_count = array_size("tokens")
    query_keys_df = _keys(
        unmatched_df,
        threshold,
        pairs=token_count <= _MAX_PAIRED,
        singles=(token_count == 1) | (token_count > _MAX_PAIRED),
    )
    catalogue_keys_df = _keys(
        catalogue_df,
        lit(min_threshold),
        pairs=token_count * min_threshold <= _MAX_PAIRED + _SIMILARITY_EPSILON,
        singles=(token_count == 1) | (token_count > _MAX_PAIRED * min_threshold),
    )
    # Two upper bounds on the token overlap: each differing mask bit is a token that only one name has,
    # and after the first two shared tokens the remaining overlap cannot exceed the shorter suffix.
    total_tokens = col("asked.size") + col("offered.size")
    mask_bound = (
        total_tokens - bit_count(col("asked.mask").bitwiseXOR(col("offered.mask")))
    ) / 2
    max_overlap = least(mask_bound, least("asked.remaining", "offered.remaining") + 2)
    # Force a sort-merge join: Spark's size estimates ignore explode, so it could wrongly choose a broadcast.
    return (
        query_keys_df.alias("asked")
        .join(catalogue_keys_df.alias("offered").hint("merge"), "key")
        .filter(
            max_overlap / (total_tokens - max_overlap)
            >= col("floor") - _SIMILARITY_EPSILON
        )
        .select("asked.canon", "offered.product_id")
        .distinct()
    )


def _select_best_match(
    candidates_df: DataFrame, unmatched_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Return the most similar candidate for each name, breaking ties by lowest product id."""
    intersection_size = array_size(array_intersect("tokens", "product_tokens"))
    union_size = array_size("tokens") + array_size("product_tokens") - intersection_size
    return (
        candidates_df.join(unmatched_df.select("canon", "tokens"), "canon")
        .join(
            catalogue_df.select("product_id", col("tokens").alias("product_tokens")),
            "product_id",
        )
        .withColumn("similarity", intersection_size / union_size)
        .groupBy("canon")
        .agg(
            F.min(struct(-col("similarity"), "product_id", "similarity")).alias("best")
        )
        .select("canon", "best.product_id", "best.similarity")
    )


def suggest_products(
    export_df: DataFrame, products_df: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each unmatched canonical name with its row count and, if similar enough, the closest product."""
    names_df = materialize(
        _with_tokens(
            materialize(_aggregate_canonical_names(export_df, products_df), "names")
        ),
        "tokens",
    )
    catalogue_df = names_df.filter(col("product_id").isNotNull())
    unmatched_df = (
        names_df.filter(col("product_id").isNull())
        .drop("product_id")
        .withColumn("floor", lit(min_similarity))
    )
    first_pass_threshold = max(_FIRST_PASS_SIMILARITY, min_similarity)
    similarity = col("similarity")

    first_pass_df = _select_best_match(
        _generate_candidates(
            unmatched_df, catalogue_df, lit(first_pass_threshold), first_pass_threshold
        ),
        unmatched_df,
        catalogue_df,
    )
    first_pass_df = materialize(first_pass_df, "first-try")
    # For the remaining names, lower the threshold only as far as their best first-pass similarity.
    remaining_df = (
        unmatched_df.join(
            first_pass_df.select("canon", similarity.alias("found")), "canon", "left"
        )
        .filter(coalesce("found", lit(0)) < first_pass_threshold)
        .withColumn("floor", greatest("found", "floor"))
    )
    second_pass_df = _select_best_match(
        _generate_candidates(remaining_df, catalogue_df, col("floor"), min_similarity),
        unmatched_df,
        catalogue_df,
    )
    best_matches_df = first_pass_df.filter(
        similarity >= first_pass_threshold
    ).unionByName(second_pass_df.filter(similarity >= min_similarity))
    return unmatched_df.select("canon", "row_count").join(
        best_matches_df, "canon", "left"
    )
