"""The command line. Every command works on an output folder that holds tables and exports."""

import argparse
import logging
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import comparison, distributions, quality, statistics, trends
from shelfmill.operators.browsing import preview
from shelfmill.operators.filters import OPERATORS, filter_by_price_range, where
from shelfmill.plans import analysis, exploring, loading, resuming, runs
from shelfmill.plans.dashboard import write_dashboard
from shelfmill.plans.tables import CLEAN, RAW
from shelfmill.schemas import GROUP_FIELDS, NUMERIC_FIELDS
from shelfmill.session import build_session
from shelfmill.sources.exports import EXPORT_TYPES, read_product_json
from shelfmill.sources.inputs import read_input, read_inputs, stream_input
from shelfmill.sources.record_files import read_record_folder
from shelfmill.sources.warehouse import ConcurrentWriteError
from shelfmill.streaming import ingest
from shelfmill.streaming.monitors import MONITORS
from shelfmill.streaming.sink import drain

log = logging.getLogger("shelfmill")

Arguments = argparse.Namespace


def _summarize_by_group(rows: DataFrame, group_col: str, args: Arguments) -> DataFrame:
    return statistics.summarize_wide(rows, [group_col], args.fields).orderBy(
        "group_value"
    )


def _build_comparison_view(rows: DataFrame, args: Arguments) -> DataFrame:
    comparison_df = comparison.compare_sources(rows, args.fields, args.min_sources)
    return comparison.preview_comparison(comparison_df, args.categories)


VIEWS: dict[str, Callable[[DataFrame, Arguments], DataFrame]] = {
    "head": lambda rows, args: preview(rows, args.rows),
    "tail": lambda rows, args: preview(rows, args.rows, tail=True),
    "columns": lambda rows, args: quality.profile_columns(rows).orderBy("position"),
    "quality": lambda rows, args: quality.quality_after_cleaning(rows),
    "describe": lambda rows, args: statistics.describe(rows).orderBy("field"),
    "summary": lambda rows, args: statistics.summarize(rows).orderBy("field"),
    "by-category": lambda rows, args: _summarize_by_group(rows, "category", args),
    "by-source": lambda rows, args: _summarize_by_group(rows, "source", args),
    "trends": lambda rows, args: trends.group_trends(rows).orderBy(
        "trend_type", *GROUP_FIELDS
    ),
    "histogram": lambda rows, args: distributions.histogram(rows, args.field).orderBy(
        "bin"
    ),
    "comparison": _build_comparison_view,
}


def scrape(spark: SparkSession, args: Arguments) -> None:
    """Extract records from fetched pages and save them as raw JSON."""
    runs.scrape(*read_inputs(spark, args.data, *runs.PAGE_INPUTS), args.out)


def process(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the tables from raw JSON, analyse them and export the results."""
    if args.files is None:
        runs.process_scraped(spark, args.out)
    else:
        runs.process_files(
            read_record_folder(spark, args.files), args.out, allow_empty=False
        )


def analyze(spark: SparkSession, args: Arguments) -> None:
    """Write the full report and the price features of products in a JSON export."""
    analysis.analyze(read_product_json(spark, args.products), args.out)


def restore(spark: SparkSession, args: Arguments) -> None:
    """Import products from a JSON export into the clean table, skipping existing URLs."""
    with runs.open_warehouse(spark, args.out).change() as transaction:
        loading.import_clean(transaction, read_product_json(spark, args.products))


def changes(spark: SparkSession, args: Arguments) -> None:
    """Print how each shop's categories changed between stored analysis runs."""
    changes_df = analysis.compare_runs(runs.open_warehouse(spark, args.out).change())
    changes_df.orderBy("source", "category", "field", "run_id").show(
        args.rows, truncate=60
    )


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Scrape, process and analyze."""
    runs.run_all(*read_inputs(spark, args.data, *runs.PAGE_INPUTS), args.out)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load scraped records into the tables, resuming any interrupted load."""
    warehouse = runs.open_warehouse(spark, args.out)
    records = read_input(spark, args.data, "scraped_records")
    resuming.load(warehouse, records)
    if args.refresh_prices:
        with warehouse.change() as transaction:
            loading.refresh_prices(transaction, records)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Update tables incrementally as new files arrive in an input table."""
    warehouse = runs.open_warehouse(spark, args.out)
    if args.name == "records":
        writer = ingest.ingest_records(
            stream_input(spark, args.data, "scraped_records"), warehouse
        )
    elif args.name == "files":
        writer = ingest.ingest_files(
            stream_input(spark, args.data, "record_files"), warehouse
        )
    elif args.name == "pages":
        pages = stream_input(spark, args.data, "listing_pages")
        shops, selector_rules = read_inputs(spark, args.data, "shops", "selector_rules")
        writer = ingest.ingest_pages(pages, shops, selector_rules, warehouse)
    else:
        monitor = MONITORS[args.name]
        writer = monitor.writer(
            stream_input(spark, args.data, monitor.input_table), warehouse
        )
    if args.every is None:
        drain(writer)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def show(spark: SparkSession, args: Arguments) -> None:
    """Print rows, statistics or a comparison of a stored table."""
    VIEWS[args.view](_read_selected_table(spark, args), args).show(
        args.rows, truncate=60
    )


def filter_rows(spark: SparkSession, args: Arguments) -> None:
    """Show the products that meet conditions or a price range, and optionally export them."""
    if len(args.conditions) % 3:
        raise ValueError("A condition is a column, an operator and a value")
    in_range_df = filter_by_price_range(
        _read_selected_table(spark, args), args.min_price, args.max_price
    )
    matched_df = where(in_range_df, *batched(args.conditions, 3))
    preview(matched_df, args.rows).show(args.rows, truncate=60)
    if args.export is not None:
        exploring.export_matching(matched_df, args.export, args.type)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export a stored table, optionally filtered by column values."""
    exploring.export_matching(
        _read_selected_table(spark, args), args.path, args.type, dict(args.where)
    )


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Save the tables behind the product dashboard."""
    write_dashboard(_read_selected_table(spark, args), f"{args.out}/reports", args.type)


def purge(spark: SparkSession, args: Arguments) -> None:
    """Drop old analysis runs, and list the folders that are no longer needed."""
    warehouse = runs.open_warehouse(spark, args.out)
    with warehouse.change() as transaction:
        analysis.purge_runs(transaction, args.keep)
    print(*warehouse.unlisted_folders(), sep="\n")


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the raw and clean tables into one folder each, and list unreferenced folders."""
    warehouse = runs.open_warehouse(spark, args.out)
    with warehouse.change() as transaction:
        transaction.compact(RAW)
        transaction.compact(CLEAN)
    print(*warehouse.unlisted_folders(), sep="\n")


def _read_selected_table(spark: SparkSession, args: Arguments) -> DataFrame:
    return runs.open_warehouse(spark, args.out).read(RAW if args.raw else CLEAN)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="shelfmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, data=False, table=False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--out", required=True, help="the folder of the tables and exports"
        )
        if data:
            subparser.add_argument(
                "--data", required=True, help="the folder of the input tables"
            )
        if table:
            subparser.add_argument(
                "--raw", action="store_true", help="use the raw table"
            )
        return subparser

    add_command("scrape", scrape, data=True)
    add_command("all", run_all, data=True)
    add_command("compact", compact)

    subparser = add_command("process", process)
    subparser.add_argument(
        "--files", help="files of JSON arrays; by default, what scrape saved"
    )

    for subparser in (add_command("analyze", analyze), add_command("import", restore)):
        subparser.add_argument(
            "products", help="clean products as JSON Lines or as JSON arrays"
        )

    add_command("changes", changes).add_argument("--rows", type=int, default=40)

    subparser = add_command("load", load, data=True)
    subparser.add_argument(
        "--refresh-prices", action="store_true", help="also update stored prices"
    )

    subparser = add_command("stream", stream, data=True)
    subparser.add_argument("name", choices=["records", "files", "pages", *MONITORS])
    subparser.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or so"
    )

    subparser = add_command("show", show, table=True)
    subparser.add_argument("view", choices=VIEWS)
    subparser.add_argument("--rows", type=int, default=40)
    subparser.add_argument(
        "--field", default="price", help="the column of the histogram"
    )
    subparser.add_argument(
        "--fields", nargs="+", default=NUMERIC_FIELDS, help="the columns to compare"
    )
    subparser.add_argument(
        "--min-sources", type=int, default=2, help="shops that a category needs"
    )
    subparser.add_argument(
        "--categories", type=int, default=7, help="largest categories to compare"
    )

    subparser = add_command("filter", filter_rows, table=True)
    operators_help = f"OP is one of {', '.join(OPERATORS)}"
    subparser.add_argument(
        "conditions", nargs="*", metavar="COLUMN OP VALUE", help=operators_help
    )
    subparser.add_argument("--min-price", type=float)
    subparser.add_argument("--max-price", type=float)
    subparser.add_argument(
        "--rows", type=int, default=exploring.PREVIEW_ROWS, help="hits to show"
    )
    subparser.add_argument("--export", help="a new path for all hits")
    subparser.add_argument("--type", choices=EXPORT_TYPES, default="csv")

    subparser = add_command("export", export, table=True)
    subparser.add_argument("path", help="a new path for the rows")
    subparser.add_argument("--type", choices=EXPORT_TYPES, default="csv")
    subparser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE")
    )

    subparser = add_command("dashboard", dashboard, table=True)
    subparser.add_argument(
        "--type", choices=["parquet", *EXPORT_TYPES], default="parquet"
    )

    subparser = add_command("purge", purge)
    subparser.add_argument(
        "--keep", type=int, required=True, help="how many of the latest runs stay"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ValueError, ConcurrentWriteError, runs.NothingToAnalyze) as exc:
        log.error("%s", exc)
        return 1
    return 0
