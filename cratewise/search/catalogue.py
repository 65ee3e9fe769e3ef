"""Vector search and near-duplicate detection over the product catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from cratewise.functions.text import product_text
from cratewise.operators.relational import prepare_for_skew_join
from cratewise.search.duplicates import find_connected_components
from cratewise.search.encoders import (
    Encoder,
    get_distinct_encoders,
    require_single_encoder,
    with_embedding,
)
from cratewise.search.index import find_similar_points
from cratewise.search.neighbours import find_nearest_exact
from cratewise.search.points import to_points
from cratewise.search.tiles import TILE_ROWS
from cratewise.sources.scratch import materialize

DEFAULT_TOP_K = 5
DUPLICATE_DISTANCE = 0.05


def build_product_description() -> Column:
    """Build the text to embed for a product from its name, category and brand."""
    return product_text(col("product_name"), col("category"), col("brand")).alias(
        "product_text"
    )


def to_search_hits(hits: DataFrame) -> DataFrame:
    """Rename the id columns of nearest-neighbour results to `search_id` and `product_id`."""
    return hits.withColumnsRenamed({"query_id": "search_id", "id": "product_id"})


def join_product_details(hits: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich search hits with the product name, category and brand."""
    detail_columns = ("product_id", "product_name", "category", "brand")
    return hits.join(products.select(*detail_columns), "product_id").select(
        "search_id", "rank", *detail_columns, "distance"
    )


def search(
    searches: DataFrame, products: DataFrame, limit: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the exact nearest products for each search. All embeddings must come from the same encoder."""
    require_single_encoder(
        get_distinct_encoders(searches) | get_distinct_encoders(products)
    )
    queries = materialize(to_points(searches, "search_id"), "queries")
    hits = materialize(
        find_nearest_exact(queries, to_points(products, "product_id"), limit), "hits"
    )
    return join_product_details(to_search_hits(hits), products)


def search_by_text(
    searches: DataFrame,
    products: DataFrame,
    encoder: Encoder,
    limit: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Re-embed both sides and run `search`, since vectors are only comparable if they share an encoder.

    Searches with a blank `query_text` return no rows.
    """
    non_blank_searches = searches.filter(col("query_text").rlike(r"\P{IsWhite_Space}"))
    embedded_searches = materialize(
        with_embedding(non_blank_searches, col("query_text"), encoder), "asked"
    )
    embedded_products = materialize(
        with_embedding(products, build_product_description(), encoder), "encoded"
    )
    return search(embedded_searches, embedded_products, limit)


def find_substitutes(
    products: DataFrame, limit: int = DEFAULT_TOP_K, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the approximate nearest neighbours of each product with a valid embedding, excluding itself."""
    return find_similar_points(
        materialize_product_points(products), limit, tile_rows=tile_rows
    ).withColumnRenamed("id", "product_id")


def materialize_product_points(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert products to points and materialize them for pairwise comparison."""
    require_single_encoder(get_distinct_encoders(products))
    return materialize(to_points(products, "product_id", *extra_columns), "points")


def find_near_duplicates(
    products: DataFrame,
    max_distance: float = DUPLICATE_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return every product with the id and size of its near-duplicate group. Groups never span suppliers."""
    points = materialize_product_points(products, "supplier_id")
    components = materialize(
        find_connected_components(points, "supplier_id", max_distance, tile_rows),
        "links",
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        products.join(
            components.withColumnRenamed("id", "product_id"), "product_id", "left"
        )
        .select("product_id", coalesce("root", "product_id").alias("group_id"))
        .join(prepare_for_skew_join(group_sizes), "group_id", "left")
        .select(
            "product_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
        )
    )
