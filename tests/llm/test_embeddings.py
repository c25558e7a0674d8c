"""Tests for near-duplicate vector detection, checked against an all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from vitalframe.llm import embeddings as search
from vitalframe.llm.embeddings import (
    near_duplicate_vectors,
    iter_candidate_pairs,
    quantise,
)
from vitalframe.llm.queries import embedding_duplicates
from vitalframe.schemas import DOUBLE, LONG, build_schema


def embeddings(spark, rows):
    schema = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def test_query_matches_brute_force(spark, small_tables):
    vectors = read_column_by_key(small_tables, "embeddings", "vec_id", "embedding")
    result = embedding_duplicates(spark, small_tables)
    actual = collect_by_id(result, "n_links", "component_id", key="vec_id")
    assert actual == brute_force.cluster_vectors(vectors, 0.95)


def test_clusters_near_threshold_across_many_tiles(spark):
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(41, 32)), [200] + [6] * 40, axis=0)
    points = (centroids + rng.normal(0, 0.23, centroids.shape)).tolist()
    vectors = dict(
        zip(rng.permutation(700).tolist(), points + [points[-1]] * 260, strict=True)
    )
    result = near_duplicate_vectors(
        embeddings(spark, vectors.items()), block_bytes=4000
    )
    expected = brute_force.cluster_vectors(vectors, 0.95)
    assert collect_by_id(result, "n_links", "component_id", key="vec_id") == expected


def test_prunes_distant_clusters_and_bounds_block_replication_per_wave(
    spark, monkeypatch
):
    def record_tiles(*args):
        tiles = original_fn(*args)
        waves.append(collect_tuples(tiles, "low", "high"))
        return tiles

    waves, original_fn = [], search._tiles
    monkeypatch.setattr(search, "_tiles", record_tiles)
    rng = np.random.default_rng(4)
    points = np.eye(16)[rng.integers(3, size=900)] + rng.normal(0, 0.07, (900, 16))
    vectors = dict(enumerate(points.tolist()))
    result = near_duplicate_vectors(
        embeddings(spark, vectors.items()), 0.95, 1500, wave_steps=5
    )
    expected = brute_force.cluster_vectors(vectors, 0.95)
    assert collect_by_id(result, "n_links", "component_id", key="vec_id") == expected

    tiles = [tile for wave in waves for tile in wave]
    assert {block for tile in tiles for block in tile} == set(range(24))
    assert len(waves) == 3 and len(set(tiles)) == len(tiles) < 0.6 * (24 * 25 / 2)
    assert all(np.bincount(np.ravel(wave)).max() <= 10 for wave in waves if wave)


@pytest.mark.parametrize("spread", [0, 0.01, 1, 100])
def test_spherical_cap_tightly_bounds_original_vectors(spread):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=24) + rng.normal(0, spread, (500, 24))
    center, radius = quantise(vectors).cap()
    max_angle = np.arccos(
        np.minimum(vectors @ center / np.linalg.norm(vectors, axis=1), 1)
    ).max()
    assert max_angle <= radius < max_angle + 0.15
    assert quantise(np.array([[1.0, 0.0], [-1.0, 0.0]])).cap()[1] == math.pi


def test_handles_float32_mixed_dimensions_and_empty_blocks(spark):
    rng = np.random.default_rng(3)
    points = [
        np.float32(1 + rng.normal(0, 0.3, dims)).tolist() for dims in [3, 5, 8] * 30
    ]
    vectors = dict(enumerate([*points, [0.0, 1.0, 1.0], [-0.0, 1.0, 1.0]]))
    df = embeddings(spark, vectors.items())
    df = df.selectExpr("vec_id", "CAST(embedding AS ARRAY<FLOAT>) AS embedding")
    result = near_duplicate_vectors(df, block_bytes=100)
    expected = brute_force.cluster_vectors(vectors, 0.95)
    assert collect_by_id(result, "n_links", "component_id", key="vec_id") == expected


def test_handles_edge_case_rows_and_cosines_at_threshold_boundary(spark):
    def unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 0.0]),
        (21, unit_vector(0.95 + 1e-12, 1)),
        (22, unit_vector(0.95 - 1e-12, -1)),
    ]
    rows += [(30, [1e-300, 0.0, 0.0])] * 2 + [(31, [5.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    result = near_duplicate_vectors(with_conflicting_columns(embeddings(spark, rows)))
    assert collect_tuples(result, *result.columns) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(14)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).count() == 0


@pytest.mark.parametrize("dims", [2, 64, 1500])
def test_candidate_bound_has_no_false_negatives_and_few_false_positives(dims):
    rng = np.random.default_rng(dims)
    vectors = rng.standard_t(3, dims) + rng.normal(size=(300, dims))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(300, 1)]
    threshold = np.median(cosines)
    is_candidate = np.zeros((300, 300), bool)
    block = quantise(vectors)
    for left_idx, right_idx, pair_mask in iter_candidate_pairs(block, block, threshold):
        is_candidate[np.ix_(left_idx, right_idx)] = pair_mask
    is_candidate = is_candidate[np.triu_indices(300, 1)]
    assert is_candidate[cosines >= threshold].all()
    assert not is_candidate[cosines < threshold - 0.2].any()


def test_block_spanning_multiple_strips_yields_each_pair_once():
    rng = np.random.default_rng(2)
    cluster_ids = rng.integers(2000, size=9000)
    block = quantise(rng.normal(size=(2000, 64))[cluster_ids])
    degrees = np.zeros(len(cluster_ids), int)
    for left_idx, right_idx, pair_mask in iter_candidate_pairs(block, block, 0.95):
        degrees[left_idx] += pair_mask.sum(axis=1)
        degrees[right_idx] += pair_mask.sum(axis=0)
    assert np.array_equal(degrees, np.bincount(cluster_ids)[cluster_ids] - 1)
