"""End-to-end CLI tests that run commands in sequence against a shared output directory."""

import json
from itertools import pairwise

import pytest

from shelfmill.cli import VIEWS, main
from shelfmill.plans.runs import open_warehouse
from shelfmill.plans.tables import CLEAN, FILE_LEDGER, QUARANTINE, RAW, SUMMARIES
from shelfmill.streaming.monitors import QUALITY_COUNTERS
from tests.support import collect_rows


def run_cli(output_dir, *args) -> int:
    return main([*map(str, args), "--out", str(output_dir)])


@pytest.fixture(scope="module")
def out(spark, tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("out")
    assert run_cli(output_dir, "all", "--data", tiny_dir) == 0
    return output_dir


@pytest.mark.parametrize("view", VIEWS)
def test_every_view_prints_rows(out, capsys, view):
    assert run_cli(out, "show", view, "--rows", 2) == 0
    row_count_with_header = capsys.readouterr().out.count("\n|")
    assert row_count_with_header == (2 if view == "quality" else 3)


def test_histogram_rejects_non_numeric_field(out, caplog):
    assert run_cli(out, "show", "histogram", "--field", "title") == 1
    assert "Not a numeric field: title" in caplog.text


def test_filter_export_and_analyze(out, tmp_path, capsys):
    assert run_cli(out, "filter", "price", ">", "10", "--raw") == 0
    assert "row_no" in capsys.readouterr().out
    assert run_cli(out, "filter", "price", ">", "ten") == 1
    assert (
        run_cli(out, "filter", "title", "contains", "e", "--export", tmp_path / "hits")
        == 0
    )
    assert (
        run_cli(
            out, "export", tmp_path / "all", "--type", "json", "--where", "title", ""
        )
        == 0
    )
    assert run_cli(tmp_path, "analyze", tmp_path / "all") == 0
    assert len(list(tmp_path.glob("analysis_*/*/_SUCCESS"))) == 2


def capture_cli_rows(capsys, output_dir, *args) -> list[dict]:
    assert run_cli(output_dir, *args) == 0
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    boundaries = [position for position, char in enumerate(lines[0]) if char == "|"]
    header, *rows = [
        [line[a + 1 : b].strip() for a, b in pairwise(boundaries)] for line in lines
    ]
    return [dict(zip(header, row)) for row in rows]


def test_comparison_grouping_and_filter_options(spark, tmp_path, capsys):
    offers = [
        ("pans", "a"),
        ("pans", "b"),
        ("pans", "c"),
        *[("cups", shop) for shop in "aabb"],
    ]
    rows = [
        {
            "id": n,
            "url": f"u{n}",
            "title": "x",
            "price": n,
            "category": category,
            "source": shop,
        }
        for n, (category, shop) in enumerate(offers)
    ]
    (tmp_path / "old.json").write_text(json.dumps(rows))
    assert run_cli(tmp_path, "import", tmp_path / "old.json") == 0

    def get_column(name, *args):
        return [row.get(name) for row in capture_cli_rows(capsys, tmp_path, *args)]

    assert (
        get_column("category", "show", "comparison", "--min-sources", 3) == ["pans"] * 3
    )
    assert (
        get_column("category", "show", "comparison", "--categories", 1) == ["cups"] * 2
    )
    assert (
        get_column("avg_rating", "show", "comparison", "--fields", "price")
        == [None] * 5
    )
    assert get_column("group_value", "show", "by-source") == ["a", "b", "c"]
    assert get_column("id", "filter", "--min-price", 2, "--max-price", 4) == [
        "2",
        "3",
        "4",
    ]
    assert get_column(
        "id", "filter", "source", "==", "b", "id", ">", 1, "--rows", 1
    ) == ["5"]
    assert run_cli(tmp_path, "filter", "price", ">") == 1
    assert get_column("status", "changes") == []


def test_dashboard(out):
    assert run_cli(out, "dashboard", "--type", "json") == 0
    assert len(list(out.glob("reports/dashboard_*/*/_SUCCESS"))) == 9


def test_process_requires_input_and_ingests_files_then_purge_deletes_run(
    spark, tmp_path, capsys
):
    assert run_cli(tmp_path, "process") == 1
    inbox = tmp_path / "inbox"
    warehouse = open_warehouse(spark, str(tmp_path))
    inbox.mkdir()
    (inbox / "a.json").write_text(
        json.dumps([{"title": "Mug", "price": "4", "url": "u"}])
    )
    (inbox / "b.json").write_text("[")
    assert run_cli(tmp_path, "process", "--files", inbox) == 0
    assert collect_rows(warehouse.read(CLEAN), "title", "price") == [("Mug", 4.0)]
    assert collect_rows(warehouse.read(QUARANTINE), "file_name") == [("b.json",)]
    assert run_cli(tmp_path, "purge", "--keep", 0) == 0
    assert (
        warehouse.read(SUMMARIES).isEmpty()
        and SUMMARIES.name in capsys.readouterr().out
    )


def test_batch_and_streaming_loads_share_tables(spark, tiny_dir, tmp_path):
    assert run_cli(tmp_path, "stream", "pages", "--data", tiny_dir) == 0
    assert run_cli(tmp_path, "load", "--refresh-prices", "--data", tiny_dir) == 0
    for name in ("records", "files", QUALITY_COUNTERS.name):
        assert run_cli(tmp_path, "stream", name, "--data", tiny_dir) == 0
    assert run_cli(tmp_path, "compact") == 0
    warehouse = open_warehouse(spark, str(tmp_path))
    for df in (warehouse.read(RAW), warehouse.read(CLEAN)):
        assert (
            df.count()
            == len(set(collect_rows(df, "url")))
            == len(set(collect_rows(df, "id")))
            > 0
        )
    assert not warehouse.read(FILE_LEDGER).isEmpty()
    assert not QUALITY_COUNTERS.read(warehouse).isEmpty()
