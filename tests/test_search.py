"""Test vector search and fuzzy name matching against brute-force reference implementations."""

import math
import random
import re
import sys
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, input_file_name

from cratewise.jobs import embeddings
from cratewise.operators.quality import ConstraintError
from cratewise.plans import search as plans
from cratewise.schemas import EMBEDDING_DIM
from cratewise.search import catalogue, duplicates, index
from cratewise.search.encoders import (
    EncoderMismatchError,
    SentenceEncoder,
    spelling_encoder,
    with_embedding,
)
from cratewise.search.neighbours import find_nearest_exact, find_nearest_by_shuffle
from cratewise.search.points import to_points
from cratewise.sources.scratch import materialize
from cratewise.sources.warehouse import open_tables
from tests.comparison import assert_same_rows
from tests.rows import (
    export_row,
    make_df,
    product_row,
    read_rows,
    collect_records,
    make_vector,
    write_tables,
)


def read_unit_vectors(folder: str, table: str) -> dict[int, np.ndarray]:
    unit_vectors = {}
    for row in read_rows(folder, table):
        values = np.array(row["embedding"] or [], float)
        if len(values) == EMBEDDING_DIM and np.isfinite(values).all() and values.any():
            unit_vectors[next(iter(row.values()))] = values / np.linalg.norm(values)
    return unit_vectors


def rank_by_brute_force(
    query: np.ndarray, points: dict[int, np.ndarray], exclude_id: int | None = None
) -> list[tuple[float, int]]:
    return sorted(
        (round(1 - float(query @ point), 12), key)
        for key, point in points.items()
        if key != exclude_id
    )


def collect_hits_by_query(
    hits_df, query_col: str, hit_col: str
) -> dict[int, list[tuple[float, int]]]:
    hits_by_query = defaultdict(list)
    for row in sorted(collect_records(hits_df), key=lambda row: row["rank"]):
        hits_by_query[row[query_col]].append((row["distance"], row[hit_col]))
        assert row["rank"] == len(hits_by_query[row[query_col]])
    return hits_by_query


def compute_recall(
    hits_by_query: dict, queries: dict, points: dict, exclude_self: bool = False
) -> float:
    assert hits_by_query.keys() == queries.keys()
    in_top_k = []
    for query_id, hits in hits_by_query.items():
        ground_truth = rank_by_brute_force(
            queries[query_id], points, query_id if exclude_self else None
        )
        distances = {point_id: distance for distance, point_id in ground_truth}
        assert hits == sorted(set(hits)) and len(hits) == len(ground_truth[:5])
        assert all(
            distance == pytest.approx(distances[point_id], abs=1e-9)
            for distance, point_id in hits
        )
        in_top_k += [distance <= ground_truth[:5][-1][0] + 1e-9 for distance, _ in hits]
    return sum(in_top_k) / len(in_top_k)


@pytest.fixture(scope="module")
def hostile_folder(tmp_path_factory) -> str:
    """Write adversarial data: unclustered vectors, many exact and near duplicates, and a long chain of neighbours."""
    rng = np.random.default_rng(6)
    unclustered = rng.normal(size=(300, EMBEDDING_DIM))
    scaled_copies = [unclustered[0] * 2.0 ** (n % 5) for n in range(200)]
    noisy_copies = unclustered[:60] + rng.normal(size=(60, EMBEDDING_DIM)) * 0.33
    dense_cluster = (
        unclustered[1]
        + rng.normal(size=(120, EMBEDDING_DIM)) * np.linspace(0.01, 0.4, 120)[:, None]
    )
    chain = [
        make_vector(math.cos(step * 0.3), math.sin(step * 0.3)) for step in range(19)
    ]
    vectors = [
        list(values)
        for values in (
            *unclustered,
            *scaled_copies,
            *noisy_copies,
            *dense_cluster,
            *chain,
        )
    ] + [None, make_vector(), [1.0]]
    ids = rng.permutation(len(vectors)) * 2**40
    query_vectors = [
        *rng.normal(size=(40, EMBEDDING_DIM)),
        unclustered[0],
        unclustered[0],
    ]
    return write_tables(
        tmp_path_factory.mktemp("hostile"),
        products=[
            product_row(int(key), embedding=values, supplier_id=2 if n % 50 == 7 else 1)
            for n, (key, values) in enumerate(zip(ids, vectors))
        ],
        product_searches=[
            {"search_id": n, "query_text": "", "embedding": list(q)}
            for n, q in enumerate(query_vectors)
        ],
    )


@pytest.fixture(params=["medium_folder", "odd_folder", "hostile_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_exact_search_matches_brute_force_with_and_without_broadcast(spark, folder):
    queries = read_unit_vectors(folder, "product_searches")
    points = read_unit_vectors(folder, "products")
    hits_by_query = collect_hits_by_query(
        plans.search_products(spark, folder), "search_id", "product_id"
    )
    assert compute_recall(hits_by_query, queries, points) == 1
    for query_id, hits in hits_by_query.items():
        assert [point_id for _, point_id in hits] == [
            point_id
            for _, point_id in rank_by_brute_force(queries[query_id], points)[:5]
        ]

    tables = open_tables(spark, folder)
    input_dfs = to_points(tables["product_searches"], "search_id"), to_points(
        tables["products"], "product_id"
    )
    assert (
        collect_hits_by_query(
            find_nearest_exact(*input_dfs, 5, max_broadcast=0, tile_rows=37),
            "query_id",
            "id",
        )
        == hits_by_query
    )


def test_indexed_search_has_high_recall_and_is_deterministic(spark, folder):
    hits, rerun_hits = (
        collect_hits_by_query(
            plans.indexed_product_search(spark, folder), "search_id", "product_id"
        )
        for _ in range(2)
    )
    assert (
        compute_recall(
            hits,
            read_unit_vectors(folder, "product_searches"),
            read_unit_vectors(folder, "products"),
        )
        >= 0.93
    )
    assert hits == rerun_hits


def test_stored_index_search_reads_only_a_subset_of_cells(large_folder, warehouse_from):
    warehouse = warehouse_from(large_folder)
    embeddings.build_index(warehouse)
    snapshot = warehouse.snapshot()
    query_df = (
        snapshot["products"]
        .filter("product_id = 2")
        .selectExpr("7L AS search_id", "embedding")
    )
    hits_df = embeddings.search_index(snapshot, query_df)
    assert hits_df.filter("rank = 1").first().product_id == 2
    cell_files = set(snapshot[embeddings.INDEX_POINTS_TABLE].inputFiles())
    assert 0 < len(cell_files & set(hits_df.inputFiles())) <= len(cell_files) / 4


def test_substitutes_have_high_recall_and_are_independent_of_tile_size(spark, folder):
    points = read_unit_vectors(folder, "products")
    hits_by_query = collect_hits_by_query(
        plans.similar_products(spark, folder), "product_id", "similar_id"
    )
    assert compute_recall(hits_by_query, points, points, exclude_self=True) >= 0.93
    repartitioned_hits_df = catalogue.find_substitutes(
        open_tables(spark, folder)["products"].repartition(7), tile_rows=37
    )
    assert (
        collect_hits_by_query(repartitioned_hits_df, "product_id", "similar_id")
        == hits_by_query
    )


@pytest.mark.parametrize(
    "tables", ["small_folder", "large_folder", "odd_folder", "hostile_folder"]
)
def test_clusters_are_non_empty_labelled_by_min_id_and_converged(
    request, warehouse_from, tables
):
    folder = request.getfixturevalue(tables)
    points = read_unit_vectors(folder, "products")
    snapshot = embeddings.cluster_products(warehouse_from(folder))
    rows = collect_records(snapshot[embeddings.CLUSTERS_TABLE])
    members = defaultdict(list)
    for row in rows:
        members[row["cluster_id"]].append(row["product_id"])
    centroids = {
        key: np.mean([points[member] for member in group], axis=0)
        for key, group in members.items()
    }
    distinct_vectors = {point.tobytes() for point in points.values()}

    assert sorted(row["product_id"] for row in rows) == sorted(points)
    assert len(members) == min(32, len(distinct_vectors)) and all(
        key == min(group) for key, group in members.items()
    )
    assert len(
        {(points[row["product_id"]].tobytes(), row["cluster_id"]) for row in rows}
    ) == len(distinct_vectors)
    assigned_sq_distances = [
        ((points[row["product_id"]] - centroids[row["cluster_id"]]) ** 2).sum()
        for row in rows
    ]
    min_sq_distances = [
        ((point - np.array([*centroids.values()])) ** 2).sum(axis=1).min()
        for point in points.values()
    ]
    assert [row["squared_distance"] for row in rows] == pytest.approx(
        assigned_sq_distances, abs=1e-6
    )
    assert sum(min_sq_distances) >= 0.995 * sum(assigned_sq_distances)
    for centroid_row in collect_records(snapshot[embeddings.CLUSTER_CENTRES_TABLE]):
        assert centroid_row["centre"] == pytest.approx(
            centroids[centroid_row["cluster_id"]], abs=1e-6
        )


@pytest.mark.parametrize("tile_rows", [4096, 12])
def test_duplicate_groups_match_brute_force(spark, folder, tile_rows):
    points = read_unit_vectors(folder, "products")
    suppliers = {
        row["product_id"]: row["supplier_id"] for row in read_rows(folder, "products")
    }
    groups = {key: {key} for key in suppliers}
    for key, point in points.items():
        for distance, other_key in rank_by_brute_force(point, points):
            if (
                distance <= 0.05
                and suppliers[key] == suppliers[other_key]
                and other_key not in groups[key]
            ):
                groups.update(
                    dict.fromkeys(merged := groups[key] | groups[other_key], merged)
                )

    actual_df = catalogue.find_near_duplicates(
        open_tables(spark, folder)["products"], tile_rows=tile_rows
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (key, min(group), len(group)) for key, group in groups.items()
    )


def make_synthetic_points(spark, count: int, clustered: bool):
    """Generate groups of four similar vectors, with group centres either hierarchically clustered or independent."""
    rng = np.random.default_rng(count)
    group_ids = np.arange(count) // 4
    vectors = 0.05 * rng.normal(size=(count, EMBEDDING_DIM))
    for groups_per_cluster, scale in (
        ((1, 0.25), (4, 0.6), (16, 1.0)) if clustered else ((1, 1.0),)
    ):
        vectors += (
            scale
            * rng.normal(size=(count, EMBEDDING_DIM))[group_ids // groups_per_cluster]
        )
    df = spark.createDataFrame(
        pa.table({"key": range(count), "embedding": list(vectors.astype(np.float32))})
    )
    return materialize(to_points(df, "key"), "points")


def count_compared_pairs(probes_df, members_df) -> int:
    cell_sizes = Counter(members_df.toArrow()["cell"].to_pylist())
    return sum(cell_sizes[cell] for cell in probes_df.toArrow()["cell"].to_pylist())


@pytest.mark.parametrize("clustered", [True, False], ids=["clustered", "diffuse"])
def test_cells_split_further_as_catalogue_grows(spark, record_property, clustered):
    """Check that comparisons grow subquadratically for clustered vectors and recall holds even for unclustered ones."""
    substitute_pair_counts = []
    duplicate_pair_counts = []
    for count in (512, 2048):
        points_df = make_synthetic_points(spark, count, clustered)
        indexed_df, levels = index.build(
            points_df, 6, vague_queries=False, cell_rows=24, fan_out=32
        )
        queries_df = index.with_probes(points_df, levels, 6)
        substitute_pair_counts.append(
            count_compared_pairs(
                queries_df.select(explode("probes").alias("cell")),
                indexed_df.select("cell"),
            )
        )
        assignments_df = duplicates.assign_overlapping_cells(
            points_df, math.sqrt(0.1), cell_rows=24, fan_out=32
        ).select("cell", "at_home")
        duplicate_pair_counts.append(
            count_compared_pairs(assignments_df, assignments_df.filter("at_home"))
        )
    record_property("pairs", (substitute_pair_counts, duplicate_pair_counts))
    sample_filter = "id % 8 = 0"
    hits_df = find_nearest_by_shuffle(queries_df.filter(sample_filter), indexed_df, 6)
    assert (
        hits_df.join(
            find_nearest_exact(points_df.filter(sample_filter), points_df, 6),
            ["query_id", "id"],
        ).count()
        >= 0.93 * 6 * count / 8
    )
    assert len(levels) > 1
    for small_count, large_count in (substitute_pair_counts, duplicate_pair_counts):
        assert large_count < (8 * small_count if clustered else count**2)


def test_embedding_produces_distinct_unit_vectors_and_preserves_other_columns(
    medium_folder, warehouse_from
):
    warehouse = warehouse_from(medium_folder)
    before_df = warehouse.snapshot()["products"]
    after_df = embeddings.embed_products(warehouse, spelling_encoder)["products"]
    rows = collect_records(
        after_df.select(catalogue.build_product_description(), "embedding")
    )
    for row in rows:
        (raw_vector,) = spelling_encoder([row["product_text"]])
        assert row["embedding"] == pytest.approx(
            raw_vector / np.linalg.norm(raw_vector), abs=1e-6
        )
    assert len({tuple(row["embedding"]) for row in rows}) == len(
        {row["product_text"] for row in rows}
    )
    assert_same_rows(after_df.drop("embedding"), before_df.drop("embedding"))


@pytest.mark.parametrize("values", [[1.0] * 383, make_vector(), make_vector(math.inf)])
def test_invalid_vectors_are_not_published(odd_folder, warehouse_from, values):
    warehouse = warehouse_from(odd_folder)
    with pytest.raises(ConstraintError, match="384 finite numbers"):
        embeddings.embed_products(warehouse, lambda texts: [values] * len(texts))
    assert warehouse.current_version() == 1


def test_pretrained_model_is_loaded_lazily_and_cached(monkeypatch):
    mock_module = Mock()
    monkeypatch.setitem(sys.modules, "sentence_transformers", mock_module)
    encoder = SentenceEncoder("some-model")
    mock_module.SentenceTransformer.assert_not_called()
    assert (
        encoder(["a"])
        is encoder(["b"])
        is mock_module.SentenceTransformer.return_value.encode.return_value
    )
    mock_module.SentenceTransformer.assert_called_once_with("some-model")


def test_external_embeddings_update_only_matching_products(
    spark, folder_of, warehouse_from
):
    warehouse = warehouse_from(
        folder_of(products=[product_row(1, embedding=make_vector(1.0)), product_row(2)])
    )
    snapshot = embeddings.store_embeddings(
        warehouse,
        make_df(spark, "products", [product_row(2, embedding=make_vector(2.0))]),
    )
    assert {
        row["product_id"]: row["embedding"][0]
        for row in collect_records(snapshot["products"])
    } == {1: 1.0, 2: 2.0}


def test_only_missing_vectors_are_encoded_and_search_rejects_mixed_encoders(
    spark, odd_folder, warehouse_from
):
    warehouse = warehouse_from(odd_folder)
    valid_vectors = read_unit_vectors(odd_folder, "products")
    original_rows = {
        row["product_id"]: row for row in read_rows(odd_folder, "products")
    }
    snapshot = embeddings.embed_missing_products(warehouse, spelling_encoder)
    for row in collect_records(
        snapshot["products"].withColumn("text", catalogue.build_product_description())
    ):
        text = row.pop("text")
        encoder = row.pop("encoder")
        original_row = original_rows.pop(row["product_id"])
        if row["product_id"] in valid_vectors:
            assert (row, encoder) == (original_row, None)
        else:
            (raw_vector,) = spelling_encoder([text])
            assert row == original_row | {
                "embedding": pytest.approx(
                    raw_vector / np.linalg.norm(raw_vector), abs=1e-6
                )
            }
            assert encoder == "spelling_encoder"
    rerun_snapshot = embeddings.embed_missing_products(warehouse, lambda _: 1 / 0)
    assert (
        not original_rows
        and rerun_snapshot.stored["products"] == snapshot.stored["products"]
    )
    saved_searches_df = snapshot["product_searches"]
    for searches_df in (
        saved_searches_df,
        with_embedding(saved_searches_df, col("query_text"), spelling_encoder),
    ):
        with pytest.raises(
            EncoderMismatchError, match="an unknown encoder and spelling_encoder"
        ):
            catalogue.search(searches_df, snapshot["products"])


def test_catalogue_tracks_encoder_across_updates(spark, folder_of, warehouse_from):
    warehouse = warehouse_from(folder_of(products=[product_row(1), product_row(2)]))
    embeddings.embed_products(warehouse, spelling_encoder)
    external_df = make_df(
        spark, "products", [product_row(2, embedding=make_vector(1.0))]
    )
    with pytest.raises(
        EncoderMismatchError, match="an unknown encoder and spelling_encoder"
    ):
        catalogue.search(
            external_df.withColumnRenamed("product_id", "search_id"),
            warehouse.snapshot()["products"],
        )
    updated_df = embeddings.store_embeddings(warehouse, external_df)["products"]
    assert dict(updated_df.select("product_id", "encoder").collect()) == {
        1: "spelling_encoder",
        2: None,
    }


def test_index_search_rejects_encoder_mismatch_and_stale_index(
    odd_folder, warehouse_from
):
    warehouse = warehouse_from(odd_folder)
    snapshot = embeddings.build_index(warehouse)
    searches_df = snapshot["product_searches"]
    with pytest.raises(EncoderMismatchError):
        embeddings.search_index(
            snapshot, with_embedding(searches_df, col("query_text"), spelling_encoder)
        )
    with pytest.raises(embeddings.StaleIndexError):
        embeddings.search_index(embeddings.normalize_embeddings(warehouse), searches_df)


def test_normalization_scales_only_non_unit_vectors_and_is_idempotent(
    folder, warehouse_from
):
    warehouse = warehouse_from(folder)
    valid_vectors = read_unit_vectors(folder, "products")
    original_vectors = {
        row["product_id"]: row["embedding"] for row in read_rows(folder, "products")
    }
    snapshot = embeddings.normalize_embeddings(warehouse)
    for row in collect_records(
        snapshot[embeddings.REPAIRS_TABLE].join(snapshot["products"], "product_id")
    ):
        original = original_vectors.pop(row["product_id"])
        norm = np.linalg.norm(original) if row["product_id"] in valid_vectors else None
        assert row["old_length"] == pytest.approx(norm)
        if norm and abs(norm - 1) > 0.001:
            assert (row["action"], row["embedding"]) == (
                "scaled",
                pytest.approx(valid_vectors[row["product_id"]]),
            )
        else:
            assert row["action"] == (
                "kept" if norm else "missing" if original is None else "unusable"
            )
            assert repr(row["embedding"]) == repr(original)
    assert not original_vectors
    assert (
        embeddings.normalize_embeddings(warehouse)[embeddings.REPAIRS_TABLE]
        .filter("action = 'scaled'")
        .isEmpty()
    )


def test_text_search_uses_same_encoder_for_queries_and_products(spark, odd_folder):
    hits_df = plans.search_products_by_text(spark, odd_folder).filter("rank = 1")
    assert {row.search_id: row.product_name[:9] for row in hits_df.collect()} == {
        1: "ORANGE, B",
        3: "Big <Pear",
    }


def canonicalize_name(name: str) -> str:
    return " ".join(sorted(re.findall("[a-z0-9]+", name.lower())))


def trigram_similarity(left_name: str, right_name: str) -> float:
    left, right = (
        {f" {w} "[i : i + 3] for w in name.split() for i in range(len(w))}
        for name in (left_name, right_name)
    )
    return len(left & right) / len(left | right)


@pytest.fixture
def misspelt_folder(folder_of) -> str:
    """Write products with random names of 1 to 400 characters, and export rows with misspelt copies of those names."""
    rng = random.Random(7)
    names = [
        "".join(
            rng.choices("abcdefg ", k=rng.choice([1, 2, 4, 9, 20, 60, 90, 130, 400]))
        )
        for _ in range(150)
    ]
    misspelt_names = [
        "".join(
            letter if rng.random() > error_rate else rng.choice(["", "x", " "])
            for letter in name
        )
        for name in names
        for error_rate in (0.03, 0.1, 0.2)
    ]
    return folder_of(
        products=[product_row(n, name) for n, name in enumerate([*names, "q"])],
        accounting_export=[
            export_row("a", n, product=name)
            for n, name in enumerate([*misspelt_names, "q q"])
        ],
    )


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder", "misspelt_folder"])
def test_suggestions_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    product_names = {
        row["product_id"]: canonicalize_name(row["product_name"])
        for row in read_rows(folder, "products")
    }
    export_name_counts = Counter(
        canonicalize_name(row["product"] or "")
        for row in read_rows(folder, "accounting_export")
    )
    expected = []
    for name in export_name_counts.keys() - {"", *product_names.values()}:
        best_score, negated_id = max(
            (trigram_similarity(name, candidate), -key)
            for key, candidate in product_names.items()
        )
        expected.append(
            (
                name,
                export_name_counts[name],
                *((-negated_id, best_score) if best_score >= 0.6 else (None, None)),
            )
        )
    assert sorted(
        map(tuple, plans.suggest_unmatched_products(spark, folder).collect())
    ) == sorted(expected)


def test_vector_updates_rewrite_only_affected_partitions(
    spark, folder_of, warehouse_from
):
    updated_id = 1
    unnormalized_id = 2**30
    missing_vector_id = 2**40
    unknown_id = 2**50
    initial_vectors = {
        updated_id: make_vector(1.0),
        unnormalized_id: make_vector(2.0),
        missing_vector_id: None,
    }
    warehouse = warehouse_from(
        folder_of(
            products=[
                product_row(key, embedding=values)
                for key, values in initial_vectors.items()
            ]
        )
    )
    updates_df = make_df(
        spark,
        "products",
        [
            product_row(key, embedding=make_vector(0.0, 1.0))
            for key in (updated_id, unknown_id)
        ],
    )
    jobs = {
        unnormalized_id: lambda: embeddings.normalize_embeddings(warehouse),
        missing_vector_id: lambda: embeddings.embed_missing_products(
            warehouse, spelling_encoder
        ),
        updated_id: lambda: embeddings.store_embeddings(warehouse, updates_df),
    }

    def get_file_by_product() -> dict[int, str]:
        return dict(
            warehouse.snapshot()["products"]
            .select("product_id", input_file_name())
            .collect()
        )

    jobs[updated_id]()
    for changed_id, job in jobs.items():
        files_before = get_file_by_product()
        job()
        assert {
            key
            for key, path in get_file_by_product().items()
            if path != files_before[key]
        } == {changed_id}

    rows = collect_records(warehouse.snapshot()["products"].orderBy("product_id"))
    assert [row["product_id"] for row in rows] == [
        updated_id,
        unnormalized_id,
        missing_vector_id,
    ]
    assert [row["embedding"] for row in rows[:2]] == [
        make_vector(0.0, 1.0),
        make_vector(1.0),
    ]
    assert np.linalg.norm(rows[2]["embedding"]) == pytest.approx(1)


def test_large_partition_is_encoded_in_bounded_batches(spark):
    def memory_limited_encoder(texts):
        if len(texts) > 512:
            raise MemoryError
        return spelling_encoder(texts)

    products_df = make_df(
        spark, "products", [product_row(n, f"Lime {n}") for n in range(1300)]
    ).coalesce(1)
    texts = dict(
        products_df.select(
            "product_id", catalogue.build_product_description()
        ).collect()
    )
    query_ids = (0, 511, 512, 1299)
    searches_df = make_df(
        spark,
        "product_searches",
        [{"search_id": n, "query_text": texts[n]} for n in query_ids],
    )
    hits_by_query = collect_hits_by_query(
        catalogue.search_by_text(searches_df, products_df, memory_limited_encoder),
        "search_id",
        "product_id",
    )
    points = {
        n: v / np.linalg.norm(v)
        for n, v in zip(texts, spelling_encoder(list(texts.values())))
    }
    for n in query_ids:
        assert [key for _, key in hits_by_query[n]] == [
            key for _, key in rank_by_brute_force(points[n], points)[:5]
        ]
