"""Test line deduplication against a sequential reference, and check chunking invariants."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

from pyspark.sql.functions import col

from shelfmill.llm.lines import (
    _find_duplicate_lines,
    line_chunks,
    remove_repeated_chunks,
    split_lines,
)
from shelfmill.llm.queries import read_documents, texts_without_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_corpus,
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
    tokenize,
)
from tests.support import collect_rows


def generate_lines(seed, count):
    return [generate_text(seed * 100_000 + n, 4) for n in range(count)]


def collect_chunks(docs):
    chunks = line_chunks(split_lines(col("text")))["chunk"]
    return collect_rows(docs.select("doc_id", "text", chunks))


def lines_of(text):
    """Split text into lines, appending blank lines to the preceding line."""
    lines = []
    for line in (text or "").split("\n"):
        if lines and not tokenize(line):
            lines[-1] += "\n" + line
        else:
            lines.append(line)
    return lines


def get_adjacent_line_pairs(text):
    """Return pairs of adjacent non-blank lines, keyed by the index of the first line."""
    lines = [line.split("\n")[0] for line in lines_of(text)]
    return {n: pair for n, pair in enumerate(pairwise(lines)) if tokenize(pair[0])}


def iter_passages(text, selected_pairs):
    lines = lines_of(text)
    for is_selected, run in groupby(
        get_adjacent_line_pairs(text).items(), lambda item: item[1] in selected_pairs
    ):
        indices = [n for n, _ in run]
        if is_selected:
            yield indices[0], "\n".join(lines[indices[0] : indices[-1] + 2])


def split_repeated_runs(rows, repeated_pairs):
    """Split repeated runs at pairs that start or end a previously seen run in any document."""
    first_doc_ids = {}
    start_pairs = set()
    end_pairs = set()
    for doc_id, text in rows:
        pairs = get_adjacent_line_pairs(text).values()
        for is_seen, run in groupby(
            pairs, lambda pair: first_doc_ids.setdefault(pair, doc_id) < doc_id
        ):
            if is_seen:
                run = list(run)
                start_pairs.add(run[0])
                end_pairs.add(run[-1])
    for doc_id, text in rows:
        pairs, lines, start = get_adjacent_line_pairs(text), lines_of(text), None
        for n in [n for n in pairs if pairs[n] in repeated_pairs]:
            start = n if start is None else start
            next_pair = pairs.get(n + 1)
            if (
                pairs[n] in end_pairs
                or next_pair in start_pairs
                or next_pair not in repeated_pairs
            ):
                yield (doc_id, start, "\n".join(lines[start : n + 2])), first_doc_ids[
                    pairs[n]
                ] < doc_id
                start = None


def brute_force_deduplicate(docs):
    rows = collect_rows(docs, "doc_id", "text")
    pair_counts = Counter(
        pair for _, text in rows for pair in get_adjacent_line_pairs(text).values()
    )
    repeated_pairs, seen_pairs, passages = (
        {pair for pair, n in pair_counts.items() if n > 1},
        set(),
        [],
    )
    for doc_id, text in rows:
        for selected_pairs in (repeated_pairs, seen_pairs):
            passages += [
                (doc_id, *passage) for passage in iter_passages(text, selected_pairs)
            ]
        seen_pairs.update(get_adjacent_line_pairs(text).values())

    passages = dict(split_repeated_runs(rows, repeated_pairs)) | dict.fromkeys(
        passages, True
    )
    occurrences = defaultdict(bool)
    chunked_rows = collect_chunks(
        make_corpus(docs.sparkSession, [text for _, _, text in passages])
    )
    for ((doc_id, start, _), removable), (_, _, chunks) in zip(
        passages.items(), chunked_rows, strict=True
    ):
        spans = pairwise(
            accumulate([len(lines_of(chunk)) for chunk in chunks], initial=start)
        )
        for span, chunk in zip(spans, chunks):
            occurrences[doc_id, *span, chunk.rstrip()] |= removable
    seen_chunks = set()
    removed_indices = defaultdict(set)
    for (doc_id, start, stop, chunk), removable in sorted(occurrences.items()):
        if removable and chunk in seen_chunks:
            removed_indices[doc_id].update(range(start, stop))
        seen_chunks.add(chunk)

    for doc_id, text in rows:
        remaining_lines = [
            line
            for n, line in enumerate(lines_of(text))
            if n not in removed_indices[doc_id]
        ]
        yield doc_id, text and "\n".join(remaining_lines), len(removed_indices[doc_id])


def test_line_dedup_matches_brute_force(spark, sample_dir, either_way):
    result = texts_without_repeated_lines(spark, sample_dir)
    expected = list(brute_force_deduplicate(read_documents(spark, sample_dir)))
    assert_native_plan(result)
    assert collect_rows(result) == expected and sum(row[2] > 0 for row in expected) > 50


def test_chunks_reconstruct_text_and_span_multiple_lines(spark):
    texts = [
        "\n\n\na\r\nb\n",
        *["\n".join(generate_lines(n, n)) for n in (*range(2, 12), 40_000)],
    ]
    for _, text, chunks in collect_chunks(make_corpus(spark, texts)):
        assert "\n".join(chunks) == text and all("\n" in chunk for chunk in chunks)
    assert 2.9 < 40_000 / len(chunks) < 3.1


def test_removes_shifted_passage_and_preserves_other_lines(spark):
    passage = generate_lines(0, 40)
    unique_lines_per_doc = [generate_lines(n, n + 3) for n in range(1, 30)]
    texts = ["\n".join(passage)] + [
        "\n".join(lines[:-3] + passage + lines[-3:]) for lines in unique_lines_per_doc
    ]
    first, *others = collect_rows(
        remove_repeated_chunks(make_corpus(spark, texts)), "doc_id", "text"
    )
    assert first[1] == texts[0]
    for (_, text), lines in zip(others, unique_lines_per_doc):
        assert text.split("\n") == lines


def test_overlapping_excerpts_share_chunks(spark):
    passage = generate_lines(0, 60)
    texts = ["\n".join(passage[shift : 60 - shift]) for shift in range(10)]
    first, *others = collect_rows(
        remove_repeated_chunks(make_corpus(spark, texts)), "doc_id", "text"
    )
    assert first[1] == texts[0]
    for shift, text in others:
        assert not set(text.split("\n")) & set(passage[shift + 8 : 52 - shift])


def test_removes_short_footer_from_original_and_empties_its_duplicate(spark):
    footer = "Home\n\nContact"
    duplicated_text = f"\nc\nd\n\n{footer}\n \ne"
    texts = [
        f"a\n{footer}",
        f"{footer}\n\nb",
        duplicated_text,
        duplicated_text,
        "f\nHome\ng",
    ]
    actual = collect_rows(
        remove_repeated_chunks(make_corpus(spark, texts)),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert [text for _, text, _ in actual] == [
        texts[0],
        "b",
        "\nc\nd\n\ne",
        "",
        texts[4],
    ]
    assert [removed for _, _, removed in actual] == [0, 2, 2, 5, 0]


def test_removes_entire_excerpt_when_source_document_is_duplicated(spark):
    original = [*generate_lines(0, 12), *["again"] * 3, *generate_lines(1, 5)]
    excerpts = [
        original[a:b]
        for a, b in [(1, 3), (4, 9), (6, 11), (12, 14), (13, 17), (17, 20)]
    ]
    excerpt_texts = [
        "\n".join([f"head {n}", *excerpt, f"foot {n}"])
        for n, excerpt in enumerate(excerpts)
    ]
    texts = ["\n".join(original), *excerpt_texts, "\n".join(original)]
    actual = collect_rows(
        remove_repeated_chunks(make_corpus(spark, texts)), "doc_id", "text"
    )
    remaining_texts = [f"head {n}\nfoot {n}" for n in range(len(excerpts))]
    assert [text for _, text in actual] == [texts[0], *remaining_texts, ""]


def test_deduplicates_run_of_identical_lines_despite_hash_ties(spark):
    docs = make_corpus(spark, ["top\n" + "again\n" * 1000 + "end"])
    assert collect_rows(remove_repeated_chunks(docs), "text") == [
        ("top\nagain\nagain\nend",)
    ]


def test_preserves_distinct_lines_and_removes_most_duplicates(spark, sample_dir):
    def collect_line_stats(docs):
        texts = [text for text, in collect_rows(docs, "text")]
        pair_counts = Counter(
            pair for text in texts for pair in get_adjacent_line_pairs(text).values()
        )
        distinct_lines = {
            line for text in texts for line in (text or "").split("\n") if line.strip()
        }
        return distinct_lines, pair_counts.total() - len(pair_counts)

    docs = read_documents(spark, sample_dir)
    lines_before, duplicates_before = collect_line_stats(docs)
    lines_after, duplicates_after = collect_line_stats(remove_repeated_chunks(docs))
    assert lines_after == lines_before and duplicates_after < 0.2 * duplicates_before


def test_handles_edge_cases_single_lines_and_intra_document_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, "one line", "one line\n\n"] * 2 + [
        "\n".join(generate_lines(1, 7) * 3000)
    ]
    docs = make_corpus(spark, texts)
    actual = collect_rows(
        remove_repeated_chunks(docs), "doc_id", "text", "removed_lines"
    )
    assert actual == list(brute_force_deduplicate(docs))
    assert [text for _, text, _ in actual[:-1]] == texts[:-1] and actual[-1][2] > 20_970


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    schema = "place long, variant int, position int, lines int, chunk string, hash long"
    rows = [(1, 0, 0, 2, "a\nb", 7), (2, 0, 0, 2, "c\nd", 7), (3, 0, 4, 2, "c\nd", 7)]
    chunks_df = make_partitioned_df(spark, schema, rows)
    assert collect_rows(_find_duplicate_lines(chunks_df)) == [(3, 0, [4, 5])]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, ["a\nb"] * 5, [5, 5, None, 9, 9])
    )
    result = remove_repeated_chunks(docs)
    assert result.columns == docs.columns
    assert collect_rows(result, "doc_id", "text", "removed_lines", "repeats") == [
        (None, "", 2, "extra"),
        *[(5, "a\nb", 0, "extra")] * 2,
        *[(9, "", 2, "extra")] * 2,
    ]
    assert collect_rows(remove_repeated_chunks(make_corpus(spark, []))) == []
