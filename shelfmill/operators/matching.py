"""Entity resolution for product listings across sources.

Records are linked to an anchor or neighbour, and connected components then merge overlapping
groups. Candidate titles still in different components are compared in tiles of bounded size.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_intersect,
    arrays_overlap,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfmill.functions.numbers import finite_or_null
from shelfmill.functions.text import title_key, title_words
from shelfmill.operators.components import connected_components
from shelfmill.operators.grouping import first_per_key
from shelfmill.operators.joins import Lookup, join_lookup
from shelfmill.operators.ordering import with_previous
from shelfmill.sources.workspace import checkpoint

# A model code has a letter before a digit, like K200. A measurement starts with a digit, like 40W.
_MODEL_CODE_PATTERN = r"^\p{L}.*[0-9]"
_MEASUREMENT_PATTERN = "^[0-9]"
# Term positions that form the first pass's blocking keys, with 0 the most distinctive term.
# Several keys are used because rare marketing words may occupy some of the top positions.
_BLOCKING_TERM_INDICES = [(0,), *combinations(range(4), 2), (0, 4), (0, 5)]
# Average number of token sets on each side of a tile. Larger buckets are split into more tiles.
_TILE_SIDE = 512
# Weights are summed in different orders, so bounds are widened to absorb floating-point error.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


def group_connected_products(
    products: DataFrame, placeholder_above: int = 100
) -> DataFrame:
    """Group products that are transitively connected by a shared title or image.

    A title or image shared by more than ``placeholder_above`` products is treated as a placeholder
    and ignored. Each product gets its group's lowest id as ``group_id``, along with the group's
    size, number of sources and best price.
    """
    match_keys = (
        products.select("id", title_key(col("title")).alias("title"), "img_url")
        .unpivot("id", ["title", "img_url"], "kind", "trait")
        .where(col("trait") != "")
    )
    anchors = (
        match_keys.groupBy("kind", "trait")
        .agg(count("*").alias("sharers"), F.min("id").alias("other"))
        .where(col("sharers").between(2, placeholder_above))
    )
    components = connected_components(
        join_lookup(match_keys, anchors, ["kind", "trait"])
    )
    labelled = products.select("id", "source", "price").join(components, "id", "left")
    return _with_group_metrics(
        labelled.withColumn("component", coalesce("component", "id"))
    )


def match_similar_titles(products: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """Group listings by fuzzy title matching; images are ignored.

    Each title is a set of tokens weighted by inverse document frequency (IDF). Two titles match
    if they share ``min_overlap`` of the lighter (lower total weight) title's weight and half of the
    heavier title's, excluding the heavier title's tokens that occur nowhere else. They must share
    three tokens, or two with a model code; share a model code if either has one; and not each have
    a code, or a measurement, that the other lacks. Word order, case and added marketing text
    therefore don't affect a match, while a different model, size or brand does. Groups are the
    connected components of the match graph.

    Returns the listings in groups that span multiple sources, with their group metrics.
    """
    # ``wording`` is the 64-bit hash of a title's token set. Matching runs on distinct token sets.
    listings = checkpoint(
        products.select("id", "source", "title", "price")
        .withColumn("words", sort_array(title_words(col("title"))))
        .withColumn("wording", xxhash64("words"))
    ).where(size("words") > 0)
    token_sets = first_per_key(
        listings.select("wording", "words", "id"), ["wording"], ["id"]
    )
    profiles = Lookup(_build_term_profiles(checkpoint(token_sets.drop("id"))), ["id"])
    singletons = profiles.entries.withColumn("component", col("id"))
    initial_components = checkpoint(
        _merge_components(singletons, _find_edges_by_blocking(profiles, min_overlap))
    )
    components = _merge_components(
        initial_components.drop("profile"),
        _find_remaining_edges(initial_components, min_overlap),
    )

    labelled = join_lookup(
        listings, components.withColumnRenamed("id", "wording"), ["wording"]
    )
    grouped = _with_group_metrics(
        labelled.select("id", "source", "title", "price", "component")
    )
    return grouped.where(col("sources") > 1)


def _merge_components(token_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel token sets so that components connected by ``edges`` share one ``component`` id."""
    component_mapping = connected_components(edges).toDF("component", "merged")
    joined = join_lookup(token_sets, component_mapping, ["component"], "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _build_term_profiles(token_sets: DataFrame) -> DataFrame:
    """Build a ``profile`` of recurring terms per token set ``id``, most distinctive first."""
    word = col("word")
    occurrences = token_sets.select("wording", explode("words").alias("word")).select(
        col("wording").alias("id"), xxhash64(word).alias("term"), word
    )
    vocabulary = occurrences.groupBy("term", word).agg(
        (count("*") > 1).alias("recurs"),
        word.rlike(_MODEL_CODE_PATTERN).alias("is_code"),
        word.rlike(_MEASUREMENT_PATTERN).alias("is_measure"),
        log1p(token_sets.count() / count("*")).alias("rarity"),
    )
    term_features = struct("recurs", "is_code", "rarity", "term", "is_measure")
    weighted = join_lookup(occurrences.drop("word"), vocabulary.drop("word"), ["term"])
    sorted_terms = weighted.groupBy("id").agg(
        sort_array(collect_list(term_features), False).alias("all")
    )

    def filter_terms(flag: str) -> Column:
        return F.filter("all", lambda term: term[flag])

    profile = struct(
        filter_terms("recurs")["term"].alias("terms"),
        filter_terms("recurs")["rarity"].alias("rarities"),
        filter_terms("is_code")["term"].alias("codes"),
        filter_terms("is_measure")["term"].alias("measures"),
        _array_sum(col("all.rarity")).alias("weight"),
    )
    return sorted_terms.select("id", profile.alias("profile"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _find_edges_by_blocking(profiles: Lookup, min_overlap: float) -> DataFrame:
    """Find most match edges by blocking, with at most two comparisons per token set per block.

    Each block member is compared with the block's lowest-weight token set, which is the most likely
    to be a subset of the others, and with its neighbour when sorted by most distinctive term.
    """
    terms = col("profile.terms")
    blocking_keys = [
        when(size(terms) > max(indices), xxhash64(*[terms[i] for i in indices]))
        for indices in _BLOCKING_TERM_INDICES
    ]
    # Pack the weight and an id tiebreaker into one integer to keep the aggregation hash-based.
    weight = (col("profile.weight") * 1000).cast("long")
    sort_key = (shiftleft(weight, 32) + pmod("id", lit(2**32))).alias("plainness")
    members = profiles.entries.select(
        "id",
        sort_key,
        get(terms, 0).alias("lead"),
        explode(array(*blocking_keys)).alias("block"),
    ).dropna(subset="block")
    anchors = (
        members.groupBy("block")
        .agg(count("*").alias("size"), min_by("id", "plainness").alias("anchor"))
        .where(col("size") > 1)
    )
    with_anchors = checkpoint(Lookup(anchors, ["block"], counted="size").join(members))
    with_neighbours = with_previous(
        with_anchors, ["block"], ["lead", "plainness", "id"], []
    )
    candidates = with_neighbours.select(
        "id", explode(array("anchor", "previous.id")).alias("other")
    )
    pairs = candidates.where(col("id") != col("other")).select(
        least("id", "other").alias("id"), greatest("id", "other").alias("other")
    )
    with_one_profile = profiles.join(checkpoint(pairs.distinct())).toDF(
        "other", "id", "partner"
    )
    with_both_profiles = profiles.join(
        with_one_profile if profiles.is_small else checkpoint(with_one_profile)
    )
    is_match = _is_match(col("profile"), col("partner"), min_overlap)
    return with_both_profiles.where(is_match).select("id", "other")


def _find_remaining_edges(token_sets: DataFrame, min_overlap: float) -> DataFrame:
    """Find an edge for every pair of components that contain matching token sets.

    Token sets are bucketed by the terms from :func:`_explode_prefix_terms`. Each term has two
    buckets: one pairs its largest component with heavier token sets outside that component, and the
    other pairs those outside it with all heavier token sets. This avoids generating pairs within a
    large component that is already connected.
    """
    prefix_terms = checkpoint(_explode_prefix_terms(token_sets, min_overlap))
    largest_components = (
        prefix_terms.groupBy("term", "component")
        .count()
        .groupBy("term")
        .agg(
            max_by("component", "count").alias("largest"),
            F.sum("count").alias("members"),
        )
    )
    is_lighter = col("is_plainer")
    in_largest_component = col("component") == col("largest")
    bucket_flags = (
        when(is_lighter, array(in_largest_component))
        .when(in_largest_component, lit([False]))
        .otherwise(lit([False, True]))
    )
    bucketed = Lookup(largest_components, ["term"], counted="members").join(
        prefix_terms
    )
    bucketed = bucketed.withColumn("half", explode(bucket_flags))
    bucket_keys = ["term", "half"]
    grid_sizes = bucketed.groupBy(*bucket_keys).agg(
        ceil(count_if(is_lighter) / _TILE_SIDE).alias("rows"),
        ceil(count_if(~is_lighter) / _TILE_SIDE).alias("columns"),
        count("*").alias("size"),
    )
    tiled = checkpoint(
        Lookup(grid_sizes.where("rows > 0 AND columns > 0"), bucket_keys, "size").join(
            bucketed
        )
    )

    def replicate_to_tiles(
        df: DataFrame, salt_axis: str, replication_axis: str, alias: str
    ) -> DataFrame:
        """Assign each token set to one grid row or column and replicate it to every tile there."""
        replicated = df.select(
            *bucket_keys,
            pmod("id", f"{salt_axis}s").alias(salt_axis),
            explode(sequence(lit(0), col(f"{replication_axis}s") - 1)).alias(
                replication_axis
            ),
            struct("id", "component", "reach", "needed", "profile").alias(alias),
        )
        # Spark would otherwise size partitions by the join's input, not its much larger output.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return replicated.repartition(
            num_partitions, *bucket_keys, "row", "column"
        ).hint("merge")

    pairs = replicate_to_tiles(
        tiled.where(is_lighter), "row", "column", "plainer"
    ).join(
        replicate_to_tiles(tiled.where(~is_lighter), "column", "row", "wordier"),
        [*bucket_keys, "row", "column"],
    )
    lighter = col("plainer")
    heavier = col("wordier")

    def build_sort_key(token_set: Column) -> Column:
        """Order by weight; on a tie the lower id counts as heavier, as in the first pass."""
        weight = token_set["profile"]["weight"]
        tiebreaker = bitwise_not(token_set["id"])
        return struct(weight.alias("weight"), tiebreaker.alias("tie"))

    is_candidate = (
        (lighter["component"] != heavier["component"])
        & (lighter["reach"] >= heavier["needed"])
        & (heavier["reach"] >= lighter["needed"])
        & (build_sort_key(lighter) < build_sort_key(heavier))
    )
    matches = pairs.where(
        is_candidate & _is_match(lighter["profile"], heavier["profile"], min_overlap)
    )
    return matches.select(
        lighter["component"].alias("id"), heavier["component"].alias("other")
    )


def _explode_prefix_terms(token_sets: DataFrame, min_overlap: float) -> DataFrame:
    """Apply prefix filtering: emit each ``term`` that could be the first one shared with a match.

    All token sets use the same term order, so their overlap is bounded by the suffix weight
    (``reach``) of their first common term: its weight plus that of all later terms. The required
    overlap (``needed``) depends on whether the token set is the lighter of the pair
    (``is_plainer``). Model codes sort first, and a token set that has any must share one.
    """
    profile = col("profile")
    is_lighter = col("is_plainer")
    idf_weights = profile["rarities"]
    codes = profile["codes"]
    suffix_weight = (
        _array_sum(F.slice(idf_weights, col("place") + 1, size(idf_weights)))
        * _ROUNDING_TOLERANCE_FACTOR
    )
    required_weight = when(is_lighter, min_overlap * profile["weight"]).otherwise(
        _array_sum(idf_weights) / 2
    )
    suffix_length = size(idf_weights) - col("place")
    is_code = array_contains(codes, col("term"))
    return (
        token_sets.select("*", posexplode(profile["terms"]).alias("place", "term"))
        .where(
            when(size(codes) > 0, is_code & (suffix_length >= 2)).otherwise(
                suffix_length >= 3
            )
        )
        .withColumn("is_plainer", explode(lit([True, False])))
        .withColumns({"reach": suffix_weight, "needed": required_weight})
        .where(col("reach") >= col("needed"))
        .drop("place")
    )


def _is_match(left: Column, right: Column, min_overlap: float) -> Column:
    def has_conflict(field: str) -> Column:
        left_terms = left[field]
        right_terms = right[field]
        return (size(array_except(left_terms, right_terms)) > 0) & (
            size(array_except(right_terms, left_terms)) > 0
        )

    def weight_if_shared(term: Column, idf: Column) -> Column:
        return when(array_contains(right["terms"], term), idf).otherwise(0.0)

    shared_weight = _array_sum(
        zip_with(left["terms"], left["rarities"], weight_if_shared)
    )
    shared_term_count = size(array_intersect(left["terms"], right["terms"]))
    has_code = size(left["codes"]) + size(right["codes"]) > 0
    shares_code = arrays_overlap(left["codes"], right["codes"])
    heavier = when(left["weight"] > right["weight"], left).otherwise(right)
    required_weight = greatest(
        min_overlap * least(left["weight"], right["weight"]),
        _array_sum(heavier["rarities"]) / 2,
    )
    has_required_terms = when(
        has_code, shares_code & (shared_term_count >= 2)
    ).otherwise(shared_term_count >= 3)
    return (
        has_required_terms
        & ~has_conflict("codes")
        & ~has_conflict("measures")
        & (shared_weight >= required_weight)
    )


def _with_group_metrics(listings: DataFrame) -> DataFrame:
    """Replace ``component`` with group_id, group_size, sources and best_price."""
    listings = checkpoint(listings)
    price = col("price")
    group_metrics = listings.groupBy("component").agg(
        F.min("id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("source").alias("sources"),
        F.min(when(finite_or_null(price) > 0, price)).alias("best_price"),
    )
    return join_lookup(listings, group_metrics, ["component"]).drop("component")
