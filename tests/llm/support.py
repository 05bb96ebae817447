"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfmill.sources.inputs import create_literal_df
from tests.support import get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345",
    "naïve café",
    "漢字かな 😀",
    "a\x00b\x1c\x85c\xa0d",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeghiklmnoprstué", k=5)) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_partitioned_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the rows spread over several partitions, in no particular order."""
    return create_literal_df(
        spark, StructType.fromDDL(schema_ddl), list(rows)
    ).repartition(3)


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence = ()
) -> DataFrame:
    """Create a single-source corpus, numbering documents from 0 unless ``ids`` is given."""
    docs = zip(ids or range(len(texts)), texts, strict=True)
    return make_partitioned_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in docs],
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = """row place variant hash chunk repeats removed_lines edges start kept removed digest
        leader node size offset target taken spans found score ids toxicity fingerprint weight
        source_no shard count component_id a.b"""
    return docs_df.withColumns({name: lit("extra") for name in names.split()})


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted([components[src], components[dst]])
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
