"""Tests for connected components and for matching listings of the same product."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

from shelfmill.operators.components import connected_components
from shelfmill.operators.matching import group_connected_products, match_similar_titles
from shelfmill.queries.matching import match_reworded_listings
from tests.support import NAN, products, collect_rows, read_table_rows


def group_by_label(members_and_labels) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in members_and_labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def test_connected_components_of_chain_star_and_random_graphs(spark, either_way):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(999, n) for n in range(500, 900)]
    edges += [tuple(rng.sample(range(-400, 0), 2)) for _ in range(250)]
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *[component_by_node.get(node, {node}) for node in edge]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (2000, 2000)], "id long, other long"
    )
    actual = collect_rows(connected_components(edges_df))
    assert len(actual) == len(component_by_node) and group_by_label(actual) == set(
        component_by_node.values()
    )


def test_long_chain_converges_to_one_component(spark):
    chain_df = spark.range(100_000).selectExpr("id", "id + 1 AS other")
    sizes_df = connected_components(chain_df).groupBy("component").count()
    assert collect_rows(sizes_df, "count") == [(100_001,)]


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "id long, other long")
    ).isEmpty()


def test_groups_transitively_by_title_and_image_ignoring_placeholders(
    spark, either_way
):
    products_df = products(
        spark,
        {"title": " Red  MUG", "source": "a", "price": 0.0, "img_url": "blank"},
        {"title": "red\nmug", "source": "b", "price": 7.0, "img_url": "mug.jpg"},
        {"title": "Cup", "price": NAN, "img_url": "mug.jpg"},
        {"title": " ", "price": -1.0, "img_url": "blank"},
        {"title": "", "img_url": "blank"},
        {"title": "mug.jpg", "img_url": ""},
    )
    groups_df = group_connected_products(products_df, placeholder_above=2)
    assert collect_rows(
        groups_df, "id", "group_id", "group_size", "sources", "best_price"
    ) == [
        *[(product_id, 1, 3, 2, 7.0) for product_id in (1, 2, 3)],
        (4, 4, 1, 0, None),
        (5, 5, 1, 0, 10.0),
        (6, 6, 1, 0, 10.0),
    ]


def test_matches_reworded_titles_but_not_other_models_or_brands(spark, either_way):
    offers = [
        ("a", "Orvel Tamber K200 Desk Lamp, 40W"),
        ("b", "DESK LAMP by Orvel | Tamber K200 40W Gift Ready"),
        ("c", "Orvel Desk Lamp Tamber K200 - 40W"),
        ("b", "Orvel Tamber K300 Desk Lamp, 40W"),
        ("c", "Quillo Brisk K200 Desk Fan"),
        ("a", "Plain jug"),
        ("a", "jug, plain"),
        ("a", "--"),
        ("b", ""),
    ]
    products_df = products(
        spark, *[{"source": source, "title": title} for source, title in offers]
    )
    matches = collect_rows(
        match_similar_titles(products_df), "id", "group_id", "sources"
    )
    assert matches == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_promotional_words_are_ignored_and_code_or_name_alone_does_not_match(spark):
    titles = [
        "Orvel Tamber K200 Desk Lamp",
        "Orvel Tamber K200 Desk Lamp 24h delivery",
        "Nordic oak dining table",
        "Nordic oak dining table bargain",
        "X9",
        "Quillo X9 Fan",
        "Brant X9 Drill",
        "Orvel Tamber Desk Lamp",
        "Velo Stick P7 USB Drive Steel 64GB",
        "Velo Stick P7 USB Drive Steel 128GB",
    ]
    for subset in (titles[:7], titles):
        products_df = products(
            spark, *[{"source": title, "title": title} for title in subset]
        )
        matches = collect_rows(match_similar_titles(products_df), "id", "group_id")
        assert matches == [(1, 1), (2, 1), (3, 3), (4, 3)]


def brute_force_groups(titles: list[frozenset]) -> set[frozenset]:
    """Return groups of matching title IDs by comparing every pair.

    Assumes distinct titles with no model codes, measurements or tokens unique to one title.
    """
    doc_freq = Counter(token for title in titles for token in title)

    def idf_weight(tokens):
        return math.fsum(math.log1p(len(titles) / doc_freq[token]) for token in tokens)

    group_by_id = {}
    for (left_id, left), (right_id, right) in combinations(enumerate(titles, 1), 2):
        min_weight, max_weight = sorted([idf_weight(left), idf_weight(right)])
        if len(left & right) >= 3 and idf_weight(left & right) >= max(
            0.8 * min_weight, max_weight / 2
        ):
            merged = frozenset().union(
                group_by_id.get(left_id, {left_id}),
                group_by_id.get(right_id, {right_id}),
            )
            group_by_id.update(dict.fromkeys(merged, merged))
    return set(group_by_id.values())


def test_grouping_titles_without_model_codes_matches_brute_force(
    spark, either_way, monkeypatch
):
    monkeypatch.setattr("shelfmill.operators.matching._TILE_SIDE", 8, raising=False)
    # Generate titles from a small vocabulary so that unrelated titles share many tokens.
    rng = random.Random(3)
    vocabulary = [a + b for a in "bdfgkl" for b in "aeiou"]
    samples = [frozenset(rng.sample(vocabulary, rng.randint(4, 8))) for _ in range(200)]
    titles = list(dict.fromkeys(samples))
    offers = [
        {"source": str(n), "title": " ".join(sorted(tokens))}
        for n, tokens in enumerate(titles)
    ]
    actual = group_by_label(
        collect_rows(match_similar_titles(products(spark, *offers)), "id", "group_id")
    )
    assert len(actual) > 10 and actual == brute_force_groups(titles)


def test_title_matches_agree_with_held_out_image_urls(spark, sample_dir):
    listings = {row["id"]: row for row in read_table_rows(sample_dir, "products")}
    group_ids = dict(
        collect_rows(match_reworded_listings(spark, sample_dir), "id", "group_id")
    )

    def get_cross_shop_pairs(groups):
        pairs = [
            [listings[n] for n in pair]
            for group in groups
            for pair in combinations(group, 2)
        ]
        return [
            (a, b) for a, b in pairs if len({a["source"], b["source"]} - {None}) == 2
        ]

    image_groups = group_by_label(
        (n, row["img_url"]) for n, row in listings.items() if row["img_url"]
    )
    same_image_pairs = get_cross_shop_pairs(
        group for group in image_groups if len(group) < 30
    )
    reworded_pairs = [
        (a, b) for a, b in same_image_pairs if a["title"].lower() != b["title"].lower()
    ]
    recalled = [
        group_ids.get(a["id"], "none") == group_ids.get(b["id"])
        for a, b in reworded_pairs
    ]
    assert len(recalled) > 100 and sum(recalled) >= 0.95 * len(recalled)

    priced_members = [
        (n, group_id) for n, group_id in group_ids.items() if listings[n]["price"] > 0
    ]
    matched_pairs = get_cross_shop_pairs(group_by_label(priced_members))
    has_similar_price = [0.5 < a["price"] / b["price"] < 2 for a, b in matched_pairs]
    assert sum(a["img_url"] != b["img_url"] for a, b in matched_pairs) > 100
    assert sum(has_similar_price) >= 0.9 * len(has_similar_price)
