"""Data quality audits of records that are dropped, masked or pending in cleaning and loading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)

from shelfmill.functions.numbers import PRICE_TOLERANCE, finite_or_null, to_number
from shelfmill.functions.text import normalize_url
from shelfmill.limits import max_key_rows
from shelfmill.operators.cleaning import (
    complete_rows,
    is_complete,
    with_finite_numbers,
    with_lowercase_keys,
    with_numbers,
)
from shelfmill.operators.grouping import KEY_HASH, first_per_key, key_hash, union_all
from shelfmill.operators.joins import split_hot_keys
from shelfmill.schemas import NUMERIC_FIELDS, REQUIRED_FIELDS
from shelfmill.sources.workspace import checkpoint

# A task holds collect_set buffers for many urls at once and can't spill them, so keep them small.
_MAX_COLLECT_SET_ROWS = 1000


def unparsable_values(records: DataFrame) -> DataFrame:
    """List the raw values that numeric parsing turns into null or 0, with occurrence counts."""
    unpivoted = with_lowercase_keys(records).unpivot(
        ["record_id", "source"], list(NUMERIC_FIELDS), "field", "raw_text"
    )
    text = col("raw_text")
    return (
        unpivoted.where(text.isNotNull() & to_number(text).isNull())
        .groupBy("field", "raw_text")
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.count_distinct("source").alias("sources"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def cleaning_outcome_counts(records: DataFrame) -> DataFrame:
    """Count each shop's input rows by cleaning outcome. The outcomes sum to ``received``.

    A row counts under the first matching outcome: redelivered, no_title, no_price, no_url,
    repeated_url (an earlier complete record from any shop has the same url), bad_price, kept.
    """
    records = with_lowercase_keys(records)
    first_null_field = coalesce(
        *[when(col(name).isNull(), name) for name in REQUIRED_FIELDS]
    )
    received_counts = records.groupBy("source", first_null_field.alias("gap")).agg(
        count("*").alias("rows"), F.count_distinct("record_id").alias("records")
    )
    candidates = complete_rows(records).select("url", "record_id", "source", "price")
    deduplicated = with_numbers(first_per_key(candidates, ["url"], ["record_id"]))
    deduplicated_counts = deduplicated.groupBy("source").agg(
        count("*").alias("firsts"), count("price").alias("priced")
    )

    def count_missing(name: str | None) -> Column:
        return F.sum(when(col("gap").eqNullSafe(name), col("records")).otherwise(0))

    return (
        union_all(received_counts, deduplicated_counts)
        .fillna(0)
        .groupBy("source")
        .agg(
            F.sum("rows").alias("received"),
            (F.sum("rows") - F.sum("records")).alias("redelivered"),
            *[count_missing(name).alias(f"no_{name}") for name in REQUIRED_FIELDS],
            (count_missing(None) - F.sum("firsts")).alias("repeated_url"),
            (F.sum("firsts") - F.sum("priced")).alias("bad_price"),
            F.sum("priced").alias("kept"),
        )
    )


def duplicate_urls(records: DataFrame) -> DataFrame:
    """Return one row per duplicated url, with its record count and conflicting-value stats."""
    df = with_numbers(with_lowercase_keys(records.where(col("url").isNotNull())))
    hot_key_threshold = min(_MAX_COLLECT_SET_ROWS, max_key_rows(df.sparkSession))
    regular_rows, hot_key_rows = split_hot_keys(df, ["url"], hot_key_threshold)

    def collect_set_size(value: Column) -> Column:
        return size(collect_set(value)).cast("long")

    # count_distinct shuffles a copy of the url with each value of each column. That spreads a hot
    # key across tasks, but other urls are cheaper to shuffle once and count within a partition.
    regular_stats = _aggregate_url_stats(
        regular_rows.repartition("url"), collect_set_size
    )
    hot_key_stats = _aggregate_url_stats(hot_key_rows, F.count_distinct)
    return regular_stats.unionByName(hot_key_stats).where(col("records") > 1)


def _aggregate_url_stats(
    df: DataFrame, count_distinct: Callable[[Column], Column]
) -> DataFrame:
    record_key = when(col("record_id").isNotNull(), struct("run_date", "record_id"))
    # The struct makes a null date count as a run. Adding zero normalises -0.0 to 0.0.
    run = struct("run_date")
    price = col("price") + 0.0
    stats = df.groupBy(key_hash("url"), "url").agg(
        count_distinct(record_key).alias("records"),
        F.min("record_id").alias("first_record_id"),
        count_distinct(run).alias("runs"),
        count_distinct(col("title")).alias("titles"),
        count_distinct(col("category")).alias("categories"),
        count_distinct(price).alias("prices"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return stats.drop(KEY_HASH)


def coverage(records: DataFrame, shop_categories: DataFrame) -> DataFrame:
    """Report each collection run's coverage by shop and category, including unconfigured pairs.

    ``listings`` counts the distinct urls with a title and a price. ``status`` is unconfigured,
    missing (no records), unusable (no listings) or ok, and ``last_good_run`` is the pair's latest
    run with listings as of that run. Shops and categories are compared in lower case.
    """
    keys = ["source", "category"]
    run = col("run_date")
    is_usable = col("title").isNotNull() & to_number(col("price")).isNotNull()
    usable_url = when(is_usable, col("url")).alias("url")
    distinct = (
        with_lowercase_keys(records)
        .select("record_id", run, *keys, usable_url)
        .distinct()
    )
    actual = checkpoint(
        distinct.groupBy(run, *keys).agg(
            count("*").alias("records"), F.count_distinct("url").alias("listings")
        )
    )
    # Each run is a calendar day, so the list of runs is small enough to collect.
    runs = lit([day for (day,) in actual.select(run).distinct().collect()])
    expected = with_lowercase_keys(shop_categories).select(
        explode(runs.cast("array<date>")).alias("run_date"),
        *keys,
        lit(1).alias("entries"),
    )
    totals = [F.sum(name).alias(name) for name in ("records", "listings", "entries")]
    has_listings = col("listings") > 0
    status = (
        when(col("entries") == 0, "unconfigured")
        .when(col("records") == 0, "missing")
        .when(has_listings, "ok")
        .otherwise("unusable")
    )
    last_good_run = F.max(when(has_listings, run)).over(
        Window.partitionBy(*keys).orderBy(run)
    )
    combined = union_all(actual, expected).fillna(0).groupBy(run, *keys).agg(*totals)
    return combined.withColumns(
        {"status": status, "last_good_run": last_good_run}
    ).drop("entries")


def url_variants(records: DataFrame) -> DataFrame:
    """Find normalised urls with several raw variants, each stored as a separate listing."""
    variants = (
        records.dropna(subset="url")
        .groupBy("url")
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    normalized_urls = variants.groupBy(normalize_url(col("url")).alias("address")).agg(
        count("*").alias("spellings"),
        F.sum("records").alias("records"),
        min_by("url", "first_record_id").alias("first_url"),
    )
    return normalized_urls.where(col("spellings") > 1)


def reconcile(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return each url in either table with the raw row that cleaning would pick and a ``status``.

    Urls missing from the clean table are pending or unusable; the rest are no_raw, same or
    price_differs.
    """
    usable_id = when(is_complete(), col("id"))
    raw_urls = (
        with_finite_numbers(raw.where(col("url").isNotNull()))
        .groupBy("url")
        .agg(
            count("*").alias("raw_rows"),
            F.min(usable_id).alias("raw_id"),
            min_by("price", usable_id).alias("raw_price"),
        )
    )
    clean_urls = clean.select(
        "url",
        col("id").alias("clean_id"),
        finite_or_null(col("price")).alias("clean_price"),
    )
    is_usable = col("raw_id").isNotNull()
    is_stored = col("clean_id").isNotNull()
    status = (
        when(~is_stored & is_usable, "pending")
        .when(~is_stored, "unusable")
        .when(~is_usable, "no_raw")
        .when(F.abs(col("raw_price") - col("clean_price")) < PRICE_TOLERANCE, "same")
        .otherwise("price_differs")
    )
    joined = raw_urls.join(clean_urls, "url", "full").fillna({"raw_rows": 0})
    return joined.withColumn("status", status)


def control_totals(df: DataFrame) -> DataFrame:
    """Compute row count, distinct urls and price sum per exact source, to compare loads."""
    return df.groupBy("source").agg(
        count("*").alias("row_count"),
        F.count_distinct("url").alias("urls"),
        coalesce(F.sum(finite_or_null(col("price"))), lit(0.0)).alias("price_sum"),
    )
