"""Tests for embedding deduplication (against all-pairs cosine) and the int8 dot product bound."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import embedding_dedup
from farelake.llm.embedding_dedup import QuantisedVectors, near_duplicate_vectors
from tests.building import INF, NAN
from tests.llm import brute_force
from tests.llm.corpora import collect_and_check_columns, with_clashes

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(rng, n_clusters, cluster_size, noise_std, dim=24):
    """Generate Gaussian clusters of vectors around random centroids."""
    centroids = rng.normal(size=(n_clusters, dim)).repeat(cluster_size, axis=0)
    return centroids + noise_std * rng.normal(size=centroids.shape)


@pytest.mark.parametrize("length", [2, 24, 1536])
def test_int8_bound_keeps_all_similar_pairs_with_few_false_positives(length):
    vectors = make_clustered_vectors(np.random.default_rng(1), 6, 50, 0.23, length)
    true_pairs = set(brute_force.find_cosine_pairs(dict(enumerate(vectors)), 0.95))
    relaxed_pairs = set(brute_force.find_cosine_pairs(dict(enumerate(vectors)), 0.92))
    tile = QuantisedVectors.of(vectors)
    candidates = {
        pair for pairs in tile.possible_pairs(tile, 0.95) for pair in zip(*pairs)
    }
    assert true_pairs and true_pairs <= candidates <= relaxed_pairs


@pytest.mark.parametrize("tile_rows", [4096, 24])
def test_degrees_and_components_match_brute_force_across_tile_sizes(spark, tile_rows):
    rng = np.random.default_rng(2)
    borderline = make_clustered_vectors(rng, 8, 30, 0.26)
    duplicates = borderline[:5].repeat(30, axis=0)
    matrix = np.vstack(
        [borderline, make_clustered_vectors(rng, 1, 150, 0.01), duplicates]
    )
    matrix *= rng.choice([1, 1, 3.7], (len(matrix), 1))
    vectors = dict(zip((rng.permutation(len(matrix)) - 99).tolist(), matrix.tolist()))
    result_df = near_duplicate_vectors(
        spark.createDataFrame(vectors.items(), EMBEDDING_SCHEMA), 0.95, tile_rows
    )

    edges = brute_force.find_cosine_pairs(vectors, 0.95)
    degrees = Counter(node for edge in edges for node in edge)
    assert {row.vec_id: row[2:] for row in result_df.collect()} == {
        vec_id: (degrees[vec_id], component_id, component_id == vec_id)
        for vec_id, component_id in brute_force.components(vectors, edges).items()
    }


def test_tile_pairs_from_distant_cells_are_pruned(spark):
    matrix = make_clustered_vectors(np.random.default_rng(3), 10, 200, 0.05)
    vectors_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "node long, vector array<double>"
    )
    tiled_df, pairs_df = embedding_dedup._assign_tiles(
        vectors_df.withColumn("copies", F.lit(1)), 0.95, 25
    )
    tile_sizes = [row["count"] for row in tiled_df.groupBy("tile").count().collect()]
    assert max(tile_sizes) < 50 and pairs_df.count() < len(tile_sizes) ** 2 / 8


def test_handles_invalid_vectors_duplicate_rows_null_ids_and_column_collisions(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    rows = [
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [1e-320, 1e-320]),
        (None, [1.0, 1.0]),
    ]
    rows += [(3, [1.0, 1.0, 0.0]), (4, [2.0, 2.0, 0.1]), (5, [-1.0, -1.0])]
    rows += enumerate(invalid_vectors, 10)
    vectors_df = with_clashes(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "kept", "n_links"
    )
    result_rows = collect_and_check_columns(near_duplicate_vectors(vectors_df))
    actual = (
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result_rows
    )
    assert Counter(actual) == Counter(
        [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
        + [(3, 1, 3, True), (4, 1, 3, False)]
        + [(vec_id, 0, vec_id, True) for vec_id in (5, *range(10, 22))]
    )


def test_empty_input(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA))
        .select("kept")
        .isEmpty()
    )
