"""Tests for export round trips and record file parsing, including malformed files."""

import csv
import json
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from shelfmill.operators.cleaning import with_finite_numbers
from shelfmill.operators.filters import InvalidFilter
from shelfmill.plans.exploring import export_matching, filter_and_export
from shelfmill.schemas import PRODUCT_SCHEMA, RECORD_FILE_SCHEMA
from shelfmill.sources import record_files
from shelfmill.sources.exports import export, read_product_json
from tests.support import INF, NAN, make_timestamp, make_df, products, collect_rows


def read_part_files(folder: Path) -> str:
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


@pytest.fixture
def awkward(spark):
    """Synthetic products with random special-character strings and numeric edge cases."""
    rng = random.Random(9)
    alphabet = [
        *"a \t\r\n\"',;\\#\0\xa0é🔥",
        "\r\n",
        "\N{LINE SEPARATOR}",
        "\N{BYTE ORDER MARK}",
    ]
    texts = ["", None, " ", '""', "\\N", "null", "NaN", "x" * 70_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(600)]
    rows = [
        {"title": text, "img_url": text, "scraped_at": make_timestamp(3, 23, 999_999)}
        for text in texts
    ]
    rows += [
        {"price": x, "rating": x} for x in (NAN, INF, -INF, 5e-324, 1e300, 0.1 + 0.2)
    ]
    return products(
        spark, *rows, {"review_count": 2**63 - 1}, {"review_count": -(2**63)}
    )


@pytest.mark.parametrize("file_type", ["csv", "json"])
def test_export_round_trip_preserves_rows(awkward, tmp_path, file_type):
    exported = export_matching(awkward, str(tmp_path / "out"), file_type)
    assert collect_rows(exported.rows) == collect_rows(with_finite_numbers(awkward))
    assert exported.count == awkward.count()


def test_csv_export_is_readable_by_standard_parser(awkward, tmp_path):
    export(awkward.coalesce(1), str(tmp_path / "out"), "csv")
    with next((tmp_path / "out").glob("part-*")).open(
        encoding="utf-8", newline=""
    ) as file:
        header, *rows = csv.reader(file)
    assert header == PRODUCT_SCHEMA.names
    assert [row[3] for row in rows] == [
        title or "" for _, title in collect_rows(awkward, "id", "title")
    ]


def test_json_export_is_valid_with_all_fields_and_unescaped_unicode(awkward, tmp_path):
    export(awkward, str(tmp_path / "out"), "json")
    text = read_part_files(tmp_path / "out")
    rows = [
        json.loads(line, parse_constant=pytest.fail)
        for line in text.split("\n")
        if line
    ]
    assert all(
        list(row) == PRODUCT_SCHEMA.names and not isinstance(row["price"], str)
        for row in rows
    )
    assert rows[0]["scraped_at"] == "2025-03-03T23:00:00.999999Z"
    assert "é" in text and "🔥" in text


def test_invalid_exports_do_not_write_or_overwrite(awkward, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        export(awkward, str(tmp_path / "out"), "xlsx")
    with pytest.raises(InvalidFilter):
        filter_and_export(awkward, "price", ">", "cheap", str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        export(awkward, str(tmp_path), "csv")
    assert not any(tmp_path.iterdir())


def test_preview_does_not_limit_export(awkward, tmp_path):
    preview, exported = filter_and_export(
        awkward, "id", "<=", "30", str(tmp_path / "out")
    )
    assert [row.id for row in preview] == list(range(1, 21))
    assert exported.count == exported.rows.count() == 30


def test_reads_products_from_json_array(spark, tmp_path):
    (tmp_path / "p.json").write_text(
        json.dumps([{"id": 1, "price": 2}, {"id": 2}], indent=2)
    )
    products_df = read_product_json(spark, str(tmp_path / "p.json"))
    assert collect_rows(products_df, "id", "price") == [(1, 2.0), (2, None)]


def parse_file_bodies(spark, *bodies):
    files = [
        {"file_id": n, "file_name": f"{n}.json", "body": b}
        for n, b in enumerate(bodies)
    ]
    return record_files.parse_files(make_df(spark, RECORD_FILE_SCHEMA, files))


def test_accepts_only_a_single_well_formed_array_of_objects(spark):
    bodies_by_reason = {
        None: [
            "[]",
            " \r\n[ {} ]\n",
            '[{"title": "a", "title": "b"}]',
            '[{"x": [1, {"y": []}]}]',
        ],
        "empty": [None, "", " \n"],
        "not_an_array": ['{"title": "a"}', "null", '""', "7", "<html>", '"[]"'],
        "broken_array": [
            '[{"title": "a"}, {"ti',
            '[{"title": "a"}',
            "[{}, 1]",
            "[null]",
            "[[]]",
        ]
        + [
            '[{}, ""]',
            "[{},]",
            "[] []",
            "[],[]",
            "[]]",
            '[]],"seal":0}',
            "[{}] x",
            "[{'a': 1}]",
        ]
        + [
            '[{"price": NaN}]',
            '[{"price": 01, "url": "u"}]',
            '[{"price": tru, "url": "u"}]',
        ]
        + [
            '[{"title": "a\nb"}]',
            '[{"x": "\\q"}]',
            '[{"title": "\\q", "url": "u"}]',
            "[{}] // x",
        ],
    }
    expected = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    files_df = parse_file_bodies(spark, *[body for body, _ in expected])
    actual = [
        (expected[n][0], reason)
        for n, reason in collect_rows(files_df, "file_id", "reason")
    ]
    assert actual == expected
    accepted_df = record_files.extract_accepted_records(files_df)
    assert collect_rows(accepted_df, "file_id", "title") == [
        (1, None),
        (2, "b"),
        (3, None),
    ]
    assert record_files.get_rejected_files(files_df).count() == len(expected) - 4


def test_field_parsing_respects_json_types(spark):
    objects = [
        {
            "title": 'caf\xe9 "🔥"',
            "price": " 1e2 ",
            "rating": 4,
            "review_count": -7.9,
            "url": "",
        },
        {
            "title": 5,
            "price": True,
            "rating": "4,5",
            "review_count": 2**63 - 1,
            "url": {"a": 1},
        },
        {"title": "t", "price": None, "review_count": 2**63, "url": "u", "rating": [4]},
        {"title": "t", "price": 1e-7, "seller": {"url": "nested"}, "URL": "other case"},
    ]
    files_df = parse_file_bodies(spark, json.dumps(objects, indent=1))
    accepted_df = record_files.extract_accepted_records(files_df)
    assert collect_rows(
        accepted_df, "record_no", "title", "price", "rating", "review_count", "url"
    ) == [
        (1, 'café "🔥"', 100.0, 4.0, -7, ""),
        (2, None, None, None, 2**63 - 1, None),
        (3, "t", None, None, None, "u"),
        (4, "t", 1e-7, None, None, None),
    ]
    assert collect_rows(record_files.build_file_ledger(files_df)) == [
        (0, "0.json", True, 4, 2)
    ]


def test_file_ids_are_ordered_by_modification_time(spark, tmp_path):
    folder = tmp_path / "raw files"
    bodies = {"b+1 %.json": "[]", "day 1/a.json": '[{"title": "é"}]', "empty.json": ""}
    for mtime, (name, body) in enumerate(bodies.items(), 1):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(body, encoding="utf-8")
        os.utime(folder / name, (mtime, mtime))
    files = collect_rows(
        record_files.read_record_folder(spark, str(folder)).drop("written_at")
    )
    assert {name: body for _, name, body in files} == bodies
    assert [name for _, name, body in files if body] == ["b+1 %.json", "day 1/a.json"]
    single_file_df = record_files.read_record_folder(
        spark, str(folder / "day 1/a.json")
    )
    assert collect_rows(single_file_df, "file_name") == [("a.json",)]


@pytest.mark.parametrize("as_array", [False, True])
def test_import_accepts_epoch_millis_and_iso_timestamps(spark, tmp_path, as_array):
    times = [1740960000000, "2025-03-03", "2025-03-03T00:00", "2025-03-03T00:00:00.000"]
    times += [
        "2025-03-03T00:00:00Z",
        "2025-03-03T01:00+01:00",
        "2025-03-02 19:00:00-05:00",
        None,
    ]
    rows = [{"id": 2**62 + n, "scraped_at": time} for n, time in enumerate(times)]
    text = json.dumps(rows, indent=2) if as_array else "\n".join(map(json.dumps, rows))
    (tmp_path / "p.json").write_text(text)
    actual = collect_rows(read_product_json(spark, str(tmp_path)), "id", "scraped_at")
    assert actual == [
        (row["id"], row["scraped_at"] and make_timestamp(3)) for row in rows
    ]


def test_import_fails_on_unparseable_timestamp(spark, tmp_path):
    (tmp_path / "p.json").write_text('[{"scraped_at": "soon"}]')
    with pytest.raises(Exception, match="Not a time: soon"):
        read_product_json(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("time", ["2025.0", "1.5", "1e12", "true", "[1]"])
def test_import_fails_when_timestamp_is_not_integer_or_string(spark, tmp_path, time):
    (tmp_path / "p.json").write_text(f'[{{"scraped_at": {time}}}]')
    with pytest.raises(Exception, match="Not a time: "):
        read_product_json(spark, str(tmp_path)).collect()


def test_json_array_with_epoch_millis_is_scanned_once(spark, tmp_path):
    def get_bytes_read():
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    times = [-1, 0, *range(1740960000000, 1740960005000)]
    file_size = (tmp_path / "p.json").write_text(
        json.dumps([{"scraped_at": time} for time in times])
    )
    bytes_before = get_bytes_read()
    millis_df = read_product_json(spark, str(tmp_path)).selectExpr(
        "unix_millis(scraped_at)"
    )
    assert collect_rows(millis_df) == [(time,) for time in times]
    # Format detection (JSON array vs. JSON Lines) reads one buffer from the first file.
    assert file_size <= get_bytes_read() - bytes_before <= 1.1 * file_size + 2**16


def test_export_counts_and_writes_rows_in_single_pass(spark, tmp_path):
    pass_count = spark.sparkContext.accumulator(0)

    def count_passes(batches):
        pass_count.add(1)
        yield from batches

    df = spark.range(5, numPartitions=1).mapInArrow(count_passes, "id long")
    assert (export(df, str(tmp_path / "rows")), pass_count.value) == (5, 1)
    assert export(df.where("false"), str(tmp_path / "none")) == 0
