"""Render report metrics as JSON documents, for any number of categories.

Each metric is serialized independently, in parallel, as a member of an object or array. An outline
defines how these containers nest. Documents are concatenated per scope or streamed as fragments.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    format_string,
    lit,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from shelfmill.operators.grouping import union_all
from shelfmill.operators.trends import TRENDS
from shelfmill.schemas import GROUP_FIELDS, INT, TEXT, build_schema
from shelfmill.sources.inputs import create_literal_df

_MEMBER_ORDER = (*GROUP_FIELDS, "text")


class JsonContainer(NamedTuple):
    """A JSON object (an array for trends) holding the metrics of a section or one of its fields."""

    section: str
    field: str | None = None

    def holds(self) -> Column:
        in_section = col("section") == self.section
        return (
            in_section
            if self.field is None
            else in_section & (col("field") == self.field)
        )


type Outline = JsonContainer | Mapping[str, Outline]

TREND_OUTLINE = {trend: JsonContainer(trend) for trend in TRENDS}


def statistics_outline(fields: Sequence[str]) -> dict[str, Outline]:
    """Build the report outline for the given fields, excluding the trend sections."""

    def build_field_containers(section: str) -> Outline:
        return {field: JsonContainer(section, field) for field in fields}

    return {
        "summary": build_field_containers("summary"),
        "nulls": JsonContainer("nulls"),
        "uniques": JsonContainer("uniques"),
        "by_source": build_field_containers("by_source"),
        "by_category": build_field_containers("by_category"),
    }


def render_json_documents(
    metrics: DataFrame, keys: Sequence[str], **outlines: Outline
) -> DataFrame:
    """Return one row per combination of ``keys``, with a JSON string column for each outline."""

    def render_part(part: str | JsonContainer) -> Column:
        if isinstance(part, str):
            return lit(part)
        members = collect_list(when(part.holds(), struct(*_MEMBER_ORDER)))
        return array_join(sort_array(members)["text"], ",")

    documents = [
        concat(*map(render_part, _parts(outline))).alias(name)
        for name, outline in outlines.items()
    ]
    return (
        metrics.withColumn("text", _render_json_member()).groupBy(*keys).agg(*documents)
    )


def render_json_fragments(metrics: DataFrame, outline: Outline) -> DataFrame:
    """Render one scope's metrics as ordered fragments that concatenate into a JSON document.

    A file has a single writer, so one task sorts the fragments, without holding them all in memory.
    """
    parts = list(enumerate(_parts(outline)))
    literals = [(position, part) for position, part in parts if isinstance(part, str)]
    positions = [
        when(part.holds(), position)
        for position, part in parts
        if isinstance(part, JsonContainer)
    ]
    members = metrics.select(
        coalesce(*positions).alias("place"), *GROUP_FIELDS, _render_json_member()
    )
    literals_df = create_literal_df(
        metrics.sparkSession, build_schema(place=INT, text=TEXT), literals
    )
    fragments = union_all(members.dropna(subset="place"), literals_df).repartition(1)
    is_first = (
        row_number().over(Window.partitionBy("place").orderBy(*_MEMBER_ORDER)) == 1
    )
    delimited = fragments.withColumn("comma", when(is_first, "").otherwise(","))
    return delimited.sortWithinPartitions("place", *_MEMBER_ORDER).select(
        concat("comma", "text")
    )


def _parts(outline: Outline) -> Iterator[str | JsonContainer]:
    if isinstance(outline, JsonContainer):
        opening, closing = "[]" if outline.section in TRENDS else "{}"
        yield from (opening, outline, closing)
        return
    for index, (name, child) in enumerate(outline.items()):
        yield f"{',' if index else '{'}{json.dumps(name)}:"
        yield from _parts(child)
    yield "}"


def _render_json_member() -> Column:
    """Render a metric as ``"key":value``, with any group name in the key; trends render as objects."""
    section, value = col("section"), col("value")

    def render_object_body(entries: Column) -> Column:
        return regexp_extract(to_json(entries), r"(?s)\{(.*)\}", 1)

    def render_entry(key: str | Column, entry_value: Column = value) -> Column:
        return render_object_body(create_map(key, entry_value))

    group = coalesce(
        *[when(section == f"by_{name}", col(name)) for name in GROUP_FIELDS]
    )
    trend_point = format_string(
        "{%s,%s}", render_object_body(struct(*GROUP_FIELDS)), render_entry("field")
    )
    return (
        when(section.isin(*TRENDS), trend_point)
        .when(
            section.isin("nulls", "uniques"), render_entry("field", value.cast("long"))
        )
        .otherwise(render_entry(concat_ws("_", "stat", group)))
        .alias("text")
    )
