"""Jobs that maintain product embeddings, their clusters and the vector search index."""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, lit, when

from cratewise.functions import vectors
from cratewise.operators.quality import enforce_constraints
from cratewise.operators.relational import update_by_key
from cratewise.schemas import EMBEDDING_DIM, PRODUCTS, TEXT
from cratewise.search import catalogue, index, kmeans
from cratewise.search.encoders import (
    Encoder,
    get_distinct_encoders,
    with_encoder_metadata,
    require_single_encoder,
    get_encoder_from_metadata,
    with_embedding,
)
from cratewise.search.neighbours import find_nearest_in_cells
from cratewise.search.points import to_points
from cratewise.sources.layouts import PartitionSpec, partition_by_key_range
from cratewise.sources.scratch import materialize, scratch_scope
from cratewise.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

NEWLY_EMBEDDED_TABLE = "newly_embedded"
REPAIRS_TABLE = "embedding_repairs"
CLUSTERS_TABLE = "product_clusters"
CLUSTER_CENTRES_TABLE = "cluster_centres"
INDEX_POINTS_TABLE = "index_points"
INDEX_SPLIT_TABLE = "index_split"

NORM_TOLERANCE = 0.001

_CELL_LAYOUT = PartitionSpec("pmod(cell, 16384)", ("cell",))


class StaleIndexError(RuntimeError):
    """Raised when the index is missing or the products have changed since it was built."""


def embed_products(warehouse: Warehouse, encoder: Encoder) -> Snapshot:
    """Embed every product description as a unit vector. Nothing is published if any vector is malformed."""
    txn = warehouse.draft()
    txn.declare(
        "products",
        with_encoder_metadata(
            txn.stored["products"].schema if "products" in txn else PRODUCTS, encoder
        ),
    )
    txn.replace(
        "products",
        with_embedding(txn["products"], catalogue.build_product_description(), encoder),
    )
    enforce_constraints(txn, "products")
    log.info("embedded %d products", txn["products"].count())
    return txn.publish()


def _rewrite_products(
    txn: Transaction,
    changed_products: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `transform` to the partitions that contain a changed product, leaving all other files untouched.

    An unpartitioned table needs a one-time full rewrite to range-partition it by `product_id`.
    """
    if changed_products.isEmpty():
        return
    if not txn.stored["products"].layout:
        txn.lay_out("products", partition_by_key_range("product_id", txn["products"]))
    partitions = txn.parts_for("products", changed_products)
    txn.replace("products", transform(txn.read("products", partitions)), partitions)


def _stage_embeddings(txn: Transaction, embeddings: DataFrame) -> None:
    """Validate the given `embedding` and `encoder` values and update the matching products by `product_id`.

    If the encoder is recorded in schema metadata, a one-time full rewrite backfills it into the `encoder` column.
    """
    metadata_encoder = "products" in txn and get_encoder_from_metadata(txn["products"])
    txn.add_columns("products", encoder=TEXT)
    if metadata_encoder:
        txn.replace(
            "products", txn["products"].withColumn("encoder", lit(metadata_encoder))
        )
    updates = embeddings.select(
        col("product_id").cast("bigint"), "embedding", "encoder"
    )
    updated_products = (
        txn["products"].drop("embedding", "encoder").join(updates, "product_id")
    )
    enforce_constraints(txn.using(products=updated_products), "products")
    _rewrite_products(
        txn, updates, lambda products: update_by_key(products, updates, "product_id")
    )


def store_embeddings(
    warehouse: Warehouse, embeddings: DataFrame, encoder: str | None = None
) -> Snapshot:
    """Store embeddings precomputed by the named encoder, matched on `product_id`. Other products keep theirs."""
    txn = warehouse.draft()
    _stage_embeddings(txn, embeddings.withColumn("encoder", lit(encoder).cast(TEXT)))
    return txn.publish()


def embed_missing_products(warehouse: Warehouse, encoder: Encoder) -> Snapshot:
    """Embed only the products without a valid embedding, and record them in the `newly_embedded` table."""
    txn = warehouse.draft()
    unembedded_products = txn["products"].filter(
        ~vectors.is_valid_vector(col("embedding"))
    )
    descriptions = unembedded_products.select(
        "product_id", catalogue.build_product_description()
    )
    txn.replace(
        NEWLY_EMBEDDED_TABLE, with_embedding(descriptions, col("product_text"), encoder)
    )
    _stage_embeddings(txn, txn[NEWLY_EMBEDDED_TABLE])
    log.info("embedded %d products", txn[NEWLY_EMBEDDED_TABLE].count())
    return txn.publish()


def normalize_embeddings(
    warehouse: Warehouse, tolerance: float = NORM_TOLERANCE
) -> Snapshot:
    """Normalize valid embeddings that are not of unit length, and publish the action taken for each product."""
    txn = warehouse.draft()
    vector, norm = col("embedding"), col("length")
    is_valid = (array_size(vector) == EMBEDDING_DIM) & (norm > 0) & (norm < np.inf)
    action = (
        when(vector.isNull(), "missing")
        .when(~is_valid.eqNullSafe(True), "unusable")
        .when(F.abs(norm - 1) > tolerance, "scaled")
        .otherwise("kept")
    )
    norm_column = {"length": vectors.length(vector)}
    products_with_norm = txn["products"].withColumns(norm_column)
    normalized = when(
        action == "scaled", vectors.divide_by_scalar(vector, norm)
    ).otherwise(vector)
    old_norm = when(is_valid, norm).alias("old_length")
    txn.replace(
        REPAIRS_TABLE,
        products_with_norm.select("product_id", action.alias("action"), old_norm),
    )
    products_to_scale = txn[REPAIRS_TABLE].filter(col("action") == "scaled")
    _rewrite_products(
        txn,
        products_to_scale,
        lambda products: products.withColumns(norm_column).withColumn(
            "embedding", normalized
        ),
    )
    return txn.publish()


@scratch_scope()
def cluster_products(warehouse: Warehouse, clusters: int = 32) -> Snapshot:
    """Cluster the product embeddings with k-means, and publish the assignments and centroids."""
    txn = warehouse.draft()
    assignments, centroids = kmeans.cluster_points(
        catalogue.materialize_product_points(txn["products"]), clusters
    )
    txn.replace(CLUSTERS_TABLE, assignments.withColumnRenamed("id", "product_id"))
    txn.replace(CLUSTER_CENTRES_TABLE, centroids.coalesce(1))
    return txn.publish()


def _get_product_paths(snapshot: Snapshot) -> list[str]:
    """Return the segment paths of the products table, which change if and only if the table does."""
    return [
        segment.path.removeprefix(snapshot.warehouse.root)
        for segment in snapshot.stored["products"].segments
    ]


@scratch_scope()
def build_index(
    warehouse: Warehouse,
    limit: int = catalogue.DEFAULT_TOP_K,
    cell_rows: int = index.CELL_ROWS,
) -> Snapshot:
    """Publish a vector index partitioned by cell and tuned for `limit` results. It is valid until the products change."""
    txn = warehouse.draft()
    points = catalogue.materialize_product_points(txn["products"])
    indexed_points, levels = index.build(
        points, limit, vague_queries=True, cell_rows=cell_rows
    )
    txn.clear(INDEX_POINTS_TABLE, indexed_points.schema)
    txn.lay_out(INDEX_POINTS_TABLE, _CELL_LAYOUT)
    txn.append(INDEX_POINTS_TABLE, indexed_points)
    for depth, level in enumerate(levels):
        txn.replace(f"{INDEX_SPLIT_TABLE}_{depth}", level.split)
    txn.notes["index"] = {
        "margins": [level.margin for level in levels],
        "encoders": list(get_distinct_encoders(txn["products"])),
        "products": _get_product_paths(txn),
    }
    return txn.publish()


def search_index(
    snapshot: Snapshot, searches: DataFrame, limit: int = catalogue.DEFAULT_TOP_K
) -> DataFrame:
    """Return the approximate nearest products for each search, reading only the partitions of probed cells."""
    index_metadata = snapshot.notes.get("index")
    if not index_metadata or index_metadata["products"] != _get_product_paths(snapshot):
        raise StaleIndexError(
            "there is no index of the current products; build it first"
        )
    require_single_encoder(
        get_distinct_encoders(searches).union(index_metadata["encoders"])
    )
    levels = [
        index.IndexLevel(snapshot[f"{INDEX_SPLIT_TABLE}_{depth}"], margin)
        for depth, margin in enumerate(index_metadata["margins"])
    ]
    queries = index.with_probes(
        materialize(to_points(searches, "search_id"), "queries"), levels, limit
    )
    probed_partitions = _CELL_LAYOUT.parts_of(
        queries.select(explode("probes").alias("cell"))
    )
    return catalogue.to_search_hits(
        find_nearest_in_cells(
            queries, snapshot.read(INDEX_POINTS_TABLE, probed_partitions), limit
        )
    )
