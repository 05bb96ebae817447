"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from shelfmill.llm.embeddings import near_duplicate_vectors
from shelfmill.llm.forest import fit_forest, unit_rows
from shelfmill.llm.queries import embedding_groups
from shelfmill.llm.queries_sql import EMBEDDING_GROUPS
from tests.llm.support import (
    find_connected_components,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import INF, NAN, assert_matches_sql, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = unit_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_matches(spark, unit_vectors, **options):
    vectors_df = make_partitioned_df(
        spark, EMBEDDING_SCHEMA, enumerate(unit_vectors.tolist())
    )
    rows = collect_rows(near_duplicate_vectors(vectors_df, **options))
    return rows, (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_embedding_groups_match_sql(spark, sample_dir):
    assert_matches_sql(
        embedding_groups(spark, sample_dir), EMBEDDING_GROUPS, sample_dir
    )


@pytest.mark.parametrize("lean", [0, 1])
def test_high_recall_and_no_false_positives_near_threshold(spark, lean):
    rng = np.random.default_rng(1)
    unit_vectors = unit_rows(rng.standard_normal((1500, 64)) + lean)
    above = make_vectors_at_cosine(unit_vectors[:1000], 0.9001, rng)
    below = make_vectors_at_cosine(unit_vectors[1000:], 0.8999, rng)
    rows, adjacency = get_actual_and_expected_matches(
        spark, np.vstack([unit_vectors, above, below]), leaf_size=32
    )
    match_counts = np.array([row[1] for row in rows])
    assert (match_counts <= adjacency.sum(axis=1)).all()
    assert match_counts.sum() >= 0.99 * adjacency.sum() >= 1980


def test_dense_clusters_and_chains_match_brute_force(spark, either_way):
    rng = np.random.default_rng(2)
    unit_vectors = unit_rows(rng.standard_normal((200, 32)))
    tight_cluster, loose_cluster = [
        make_vectors_at_cosine(unit_vectors[[n] * 150], c, rng)
        for n, c in ((0, 0.999), (1, 0.955))
    ]
    borderline = make_vectors_at_cosine(unit_vectors[[0] * 20], 0.905, rng)
    chain = [unit_vectors[2:3]]
    for _ in range(10):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    all_vectors = np.vstack(
        [
            unit_vectors,
            tight_cluster,
            loose_cluster,
            borderline,
            *chain,
            unit_vectors[[3] * 100],
            borderline[:5],
        ]
    )
    rows, adjacency = get_actual_and_expected_matches(
        spark, all_vectors, leaf_size=32, recall=1
    )
    components = find_connected_components(
        range(len(all_vectors)), zip(*np.nonzero(adjacency))
    )
    assert [row[2:] for row in rows] == [
        (component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    false_negatives = adjacency.sum(axis=1) - [row[1] for row in rows]
    assert (
        false_negatives.min() == 0 and false_negatives.sum() <= 0.001 * adjacency.sum()
    )


def test_dense_cluster_forms_clique_with_bounded_leaf_fanout():
    rng = np.random.default_rng(3)
    unit_vectors = unit_rows(rng.standard_normal((2000, 64)))
    cluster = make_vectors_at_cosine(unit_vectors[[0] * 1000], 0.999, rng)
    forest = fit_forest(
        np.vstack([unit_vectors, cluster]), depth=8, threshold=0.9, recall=0.99, seed=0
    )
    assert set(forest.cliques(cluster)) == {0}
    assert len(forest.leaves(cluster)[0]) < 4 * len(forest.cuts) * len(cluster)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    valid_rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200]),
        *[(22, [0.0, 1.0])] * 2,
        (None, [2.0, 0.1]),
    ]
    vectors_df = with_conflicting_columns(
        make_partitioned_df(
            spark,
            EMBEDDING_SCHEMA,
            [*enumerate(invalid_vectors), *valid_rows, (23, [-1.0, 0.0])],
        )
    )
    assert collect_rows(near_duplicate_vectors(vectors_df)) == [
        (None, 2, 20, False),
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        (20, 2, 20, True),
        (21, 2, 20, False),
        *[(22, 1, 22, True)] * 2,
        (23, 0, 23, True),
    ]
    assert (
        collect_rows(
            near_duplicate_vectors(make_partitioned_df(spark, EMBEDDING_SCHEMA, []))
        )
        == []
    )
