"""Test source mixing: compare targets with a Python reference and blocks with the input text."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id

from shelfmill.limits import MAX_BROADCAST_BYTES_CONF
from shelfmill.llm.documents import DOC_KEY, key_columns
from shelfmill.llm.mixing import mix_sources, named_weights, permute_index
from shelfmill.llm.queries import mix_usage, read_documents, training_mix
from shelfmill.session import temporary_conf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_partitioned_df,
    with_conflicting_columns,
    tokenize,
)
from tests.support import (
    collect_dicts,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_unique_word_docs(spark, doc_specs):
    """Build documents with globally unique words from (source, word count) pairs."""
    rows = [
        (doc_id, " ".join(f"{doc_id}:{word}" for word in range(size)), source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]
    return make_partitioned_df(spark, DOCUMENT_SCHEMA, rows)


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(usage, texts_and_sources):
    source_sizes = Counter()
    sampled_counts = Counter()
    for text, source in texts_and_sources:
        source_sizes[source] += len(tokenize(text))
    targets = compute_expected_targets(source_sizes)
    assert len(usage) == len(texts_and_sources)
    for row in usage:
        assert (
            row["source_size"] == source_sizes[row["source"]]
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        sampled_counts[row["source"]] += row["taken"]
    assert all(
        abs(sampled_counts[source] - target) <= 1 for source, target in targets.items()
    )


def test_mix_meets_targets_regardless_of_partitioning(spark, sample_dir, either_way):
    result = mix_usage(spark, sample_dir)
    assert_native_plan(result)
    usage = collect_dicts(result)
    documents = read_table_rows(sample_dir, "documents")
    assert_meets_targets(usage, [(row["text"], row["source"]) for row in documents])
    assert (
        collect_dicts(
            training_mix(read_documents(spark, sample_dir).repartition(7)).usage()
        )
        == usage
    )


def test_handles_edge_case_rows(spark):
    rows = [(n, text, "é") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, None, "Blank")
    ]
    rows += [
        (None, "a b c", None),
        (21, "x y", "😀"),
        (21, "x y", "😀"),
        (22, "w " * 90_000, "￮"),
    ]
    docs = with_conflicting_columns(make_partitioned_df(spark, DOCUMENT_SCHEMA, rows))
    mix = training_mix(docs)
    usage = collect_dicts(mix.usage())
    sampled_df = mix.documents()
    assert_meets_targets(usage, [row[1:] for row in rows])
    assert sampled_df.dtypes == docs.dtypes
    word_count = sum(len(tokenize(row.text)) for row in sampled_df.collect())
    assert word_count == sum(row["taken"] for row in usage)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = training_mix(make_partitioned_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_rows(mix.usage(), "target", "taken") == [(0, 0)] * len(rows)
    assert mix.blocks().collect() == mix.documents().collect() == []


def test_word_counts_match_across_blocks_documents_and_usage(spark):
    docs = make_unique_word_docs(spark, [("abc"[n % 3], 7 * n % 50) for n in range(90)])
    weights = named_weights({"a": 3, "b": 1})
    mix = mix_sources(docs, weights, share=0.7, block_words=16, shard_blocks=10)
    blocks = mix.blocks().collect()
    sampled_rows = mix.documents().collect()
    usage = collect_dicts(mix.usage())
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in sampled_rows for word in tokenize(row.text)
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter({row["doc_id"]: row["taken"] for row in usage})

    assert (
        max(word_counts.values()) == 2
        and sum(len(block.words) != 16 for block in blocks) <= 3
    )
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    for row in usage:
        min_epochs, max_epochs = {"a": (1, 2), "b": (0, 1), "c": (0, 0)}[row["source"]]
        assert min_epochs * row["size"] <= row["taken"] <= max_epochs * row["size"]


def test_usage_counts_only_words_packed_into_blocks(spark):
    docs = make_unique_word_docs(spark, [("a", 10), ("a", 7), ("a", 5)])
    planned_mix = mix_sources(docs, named_weights({"a": 1}), share=2, block_words=4)
    mix = replace(planned_mix, docs=docs.where("doc_id != 1"))
    assert collect_rows(mix.usage(), "doc_id", "taken") == [(0, 20), (1, 0), (2, 10)]
    assert sum(len(block.words) for block in mix.blocks().collect()) == 30


def test_block_packing_shuffles_text_once(spark):
    mix = training_mix(
        make_unique_word_docs(spark, [("ab"[n % 2], 9) for n in range(600)])
    )
    lookup_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MAX_BROADCAST_BYTES_CONF: "1000",
    }
    with temporary_conf(spark, lookup_broadcast_conf):
        plan = get_physical_plan(mix.blocks())
    assert len(re.findall(r"\) Exchange\nInput .*row#", plan)) == 1
    assert "Exchange" not in plan.split("SortMergeJoin")[0]


@pytest.mark.parametrize("block_words", [5, 200])
def test_blocks_are_complete_across_bucket_boundaries(
    spark, monkeypatch, either_way, block_words
):
    monkeypatch.setattr("shelfmill.llm.racks._RACK_ROWS", 1)
    doc_specs = (
        [("dense", n % 9) for n in range(300)] + [("sparse", 3)] * 4 + [(None, 700)] * 2
    )
    edge_case_rows = [(None, text, "dense") for text in EDGE_CASE_TEXTS] + [
        (1, None, "blank"),
        (7, "v w", "dense"),
    ]
    edge_case_rows += [
        (400, "x y z", source) for source in ("dense", "dense", "dense", "sparse", None)
    ]
    docs = make_unique_word_docs(spark, doc_specs).union(
        make_partitioned_df(spark, DOCUMENT_SCHEMA, edge_case_rows)
    )
    mix = mix_sources(docs, lit(1), share=1.7, block_words=block_words, shard_blocks=10)

    expected = defaultdict(list)
    texts_df = docs.select(*key_columns(), "text").distinct()
    columns = "shard", "slot", "offset", "first_word", "words", "text"
    for shard, slot, _, start, word_count, text in collect_rows(
        mix.spans.join(texts_df, list(DOC_KEY)), *columns
    ):
        expected[shard, slot] += tokenize(text)[start : start + word_count]
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        blocks = collect_rows(mix.blocks(), "shard", "slot", "words")
    assert blocks == [(*block_key, words) for block_key, words in expected.items()]


def test_skewed_source_is_packed_across_many_tasks(spark):
    mix = mix_sources(
        make_unique_word_docs(spark, [("a", 4)] * 4000), lit(1), block_words=8
    )
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": "4"}):
        blocks_per_partition = Counter(
            collect_rows(mix.blocks().select(spark_partition_id()))
        )
    assert (
        blocks_per_partition.total() == 2000
        and max(blocks_per_partition.values()) < 400
    )


def test_counts_per_shard_are_multinomial(spark):
    docs = make_unique_word_docs(spark, [("ab"[n % 2], 1000) for n in range(40)])
    mix = mix_sources(
        docs, named_weights({"a": 3, "b": 1}), block_words=1, shard_blocks=100
    )
    early_shards = mix.spans.where("shard < 380").groupBy("shard")
    counts = collect_rows(early_shards.agg(count("*"), count_if(col("source_no") == 0)))
    _, slot_counts, source_a_counts = np.array(counts).T
    assert set(slot_counts) == {100} and source_a_counts.mean() == pytest.approx(
        75, abs=1
    )
    assert source_a_counts.var() == pytest.approx(100 * 0.75 * 0.25, rel=0.25)


@pytest.mark.parametrize("n", [1, 2, 97, 1000])
def test_permutations_are_complete_and_differ_by_key(spark, n):
    permuted_df = spark.range(n).select(
        *[permute_index(col("id"), lit(n), lit(key)) for key in (1, 2)]
    )
    first, second = zip(*permuted_df.collect())
    assert sorted(first) == sorted(second) == list(range(n))
    assert n < 97 or abs(np.corrcoef(first, second)[0, 1]) < 0.3
