"""Product search and clustering. The default encoder captures lexical rather than semantic similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from cratewise.jobs import embeddings
from cratewise.search import catalogue
from cratewise.search.encoders import Encoder, spelling_encoder
from cratewise.search.suggestions import suggest_products
from cratewise.sources.warehouse import open_tables, create_scratch_warehouse


def embed_products(
    spark: SparkSession, folder: str, encoder: Encoder = spelling_encoder
) -> DataFrame:
    """Embed each product and return its description and stored unit-length embedding."""
    published = embeddings.embed_products(
        create_scratch_warehouse(open_tables(spark, folder), "products"), encoder
    )
    embedding_dim = array_size("embedding").alias("width")
    return published["products"].select(
        "product_id", catalogue.build_product_description(), embedding_dim, "embedding"
    )


def embed_missing_products(
    spark: SparkSession, folder: str, encoder: Encoder = spelling_encoder
) -> DataFrame:
    """Backfill missing or invalid embeddings and return all products, with the text and encoder for new embeddings."""
    published = embeddings.embed_missing_products(
        create_scratch_warehouse(open_tables(spark, folder), "products"), encoder
    )
    newly_embedded_df = published[embeddings.NEWLY_EMBEDDED_TABLE].select(
        "product_id", "product_text"
    )
    action = (
        when(col("product_text").isNull(), "kept").otherwise("embedded").alias("action")
    )
    products_df = published["products"].join(newly_embedded_df, "product_id", "left")
    return products_df.select(
        "product_id", action, "product_text", "encoder", "embedding"
    )


def normalize_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize product embeddings and return each one with the action taken."""
    published = embeddings.normalize_embeddings(
        create_scratch_warehouse(open_tables(spark, folder), "products")
    )
    return published[embeddings.REPAIRS_TABLE].join(
        published["products"].select("product_id", "embedding"), "product_id"
    )


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five products for each saved search by exact nearest-neighbour search on stored embeddings."""
    tables = open_tables(spark, folder)
    return catalogue.search(tables["product_searches"], tables["products"])


def search_products_by_text(
    spark: SparkSession, folder: str, encoder: Encoder = spelling_encoder
) -> DataFrame:
    """Find the five nearest products for each text query, using the same encoder for queries and products."""
    tables = open_tables(spark, folder)
    return catalogue.search_by_text(
        tables["product_searches"], tables["products"], encoder
    )


def indexed_product_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five products for each saved search using a stored approximate nearest-neighbour index."""
    tables = open_tables(spark, folder)
    index_tables = embeddings.build_index(create_scratch_warehouse(tables, "products"))
    return embeddings.search_index(index_tables, tables["product_searches"])


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find five close substitutes for each product."""
    return catalogue.find_substitutes(open_tables(spark, folder)["products"])


def cluster_products(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product to one of 32 clusters by embedding similarity."""
    return embeddings.cluster_products(
        create_scratch_warehouse(open_tables(spark, folder), "products")
    )[embeddings.CLUSTERS_TABLE]


def near_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of near-duplicate products from the same supplier."""
    return catalogue.find_near_duplicates(open_tables(spark, folder)["products"])


def suggest_unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest fuzzy match for each unmatched product name in the accounting export."""
    tables = open_tables(spark, folder)
    return suggest_products(tables["accounting_export"], tables["products"])
