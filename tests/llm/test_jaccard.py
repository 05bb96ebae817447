"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit, struct

from shelfmill.llm.count_tree import CountTree
from shelfmill.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from shelfmill.llm.linking import TILE_KEY, assign_tiles
from shelfmill.llm.queries import shingle_groups
from shelfmill.llm.queries_sql import SHINGLE_GROUPS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_text,
    find_connected_components,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_rows


def brute_force_clusters(texts, threshold_percent=75, n=5):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    cluster_ids = find_connected_components(range(len(texts)), similar_pairs)
    return [
        (i, len(shingles), cluster_ids[i]) for i, shingles in enumerate(shingle_sets)
    ]


def test_shingle_groups_match_sql(spark, sample_dir):
    assert_matches_sql(shingle_groups(spark, sample_dir), SHINGLE_GROUPS, sample_dir)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(
    spark, either_way
):
    words = generate_text(1, 300).split()
    long_text = generate_text(2, 60_000)
    at_threshold = [" ".join(generate_text(3, 104).split()[:n]) for n in (104, 79)]
    below_threshold = [" ".join(generate_text(4, 104).split()[:n]) for n in (104, 78)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    variants = [
        "Two  Words",
        "two\twords\n",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        *variants,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_random_words(long_text, 1, 999),
    ]
    actual = collect_rows(near_duplicate_groups(make_corpus(spark, texts)))
    assert actual == brute_force_clusters(texts)
    assert [row[2] for row in actual[:24]] == [0, 0, 2, 3] + [4] * 20


@pytest.mark.parametrize("percent, words", [(75, 5), (50, 1)])
def test_clusters_match_brute_force_with_large_cells(spark, percent, words):
    rng = random.Random(percent)
    base = generate_text(1, 100)
    vocabulary = generate_text(2, 30).split()
    texts = [replace_random_words(base, n, 1) for n in range(60)] + [base] * 40
    parents = [replace_random_words(base, 100 + n, 4) for n in range(60)]
    texts += parents + [
        replace_random_words(parent, 200 + n, 2) for n, parent in enumerate(parents)
    ]
    texts += [" ".join(rng.sample(vocabulary, rng.randint(6, 12))) for _ in range(150)]
    texts += [
        " ".join(generate_text(10 + n, 40) for n in rng.sample(range(14), 5))
        for _ in range(100)
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_corpus(spark, texts), percent / 100, words, 100 * words
    )
    assert collect_rows(groups_df) == brute_force_clusters(texts, percent, words)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    rows = [
        *[(7, first)] * 2,
        (9, replace_random_words(first, 1, 1)),
        (None, first),
        (7, second),
        (8, second),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (1, None),
        (2, None),
        (3, ""),
        (4, "alone"),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(make_corpus(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        *rows[7:],
        *sorted([(7, first), (7, second)]),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicate_groups(make_corpus(spark, []))) == []


def test_count_tree_finds_all_similar_sets_and_prunes_candidates(monkeypatch):
    rng = np.random.default_rng(1)
    bases = [rng.integers(-(2**63), 2**63, rng.integers(40, 80)) for _ in range(400)]
    sets = [np.sort(base[rng.random(len(base)) < 0.87]) for base in bases * 3]
    calls = []
    original_is_similar = CountTree._is_similar
    monkeypatch.setattr(
        CountTree,
        "_is_similar",
        lambda *args: calls.append(1) or original_is_similar(*args),
    )
    tree = CountTree(sets, np.arange(len(sets)), Fraction(3, 4))
    for probe in range(0, len(sets), 10):
        probe_set = set(sets[probe])
        related = [(n, set(sets[n])) for n in range(probe % 400, len(sets), 400)]
        expected = [
            n
            for n, other in related
            if 4 * len(probe_set & other) >= 3 * len(probe_set | other)
        ]
        assert sorted(tree.similar(probe, lambda members: members >= 0)) == expected
    assert len(calls) <= 4 * 120


def test_tiles_cover_each_candidate_pair_exactly_once(spark):
    group_ids = [1] * 60 + [2] * 5 + [None] * 10
    members_df = make_partitioned_df(
        spark, "node long, kin long", enumerate(group_ids)
    ).withColumn("cell", lit(0))
    members_agg = collect_list(struct("node", "block"))
    tiles_df = assign_tiles(members_df, lit(1), 10).groupBy(*TILE_KEY).agg(members_agg)
    candidate_pairs = [
        (a.node, b.node)
        for _, low, high, tile_members in tiles_df.collect()
        for a, b in combinations(sorted(tile_members), 2)
        if low == high or a.block != b.block
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a, b in combinations(range(75), 2) if b >= 60
    ]
