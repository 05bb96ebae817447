"""Crawl health metrics: blocked and failed fetches, selector rule usage and pagination paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from shelfmill.functions.blocking import block_reason
from shelfmill.functions.times import utc_day, utc_hour
from shelfmill.operators.extraction import (
    fetched_pages,
    load_rules,
    scan_pages,
    with_shop,
)
from shelfmill.operators.grouping import first_per_key
from shelfmill.operators.joins import join_lookup
from shelfmill.sources.workspace import checkpoint, checkpoint_iteration, scratch_folder

# Transient HTTP statuses for which a retry may succeed.
RETRY_STATUSES = (408, 429, 500, 502, 503, 504, 522, 524)

PAGE_OUTCOMES = ("blocked", "failed", "no_cards", "productive")


def _is_blocked() -> Column:
    return block_reason(col("html"), col("url")).isNotNull()


def blocked_pages(pages: DataFrame) -> DataFrame:
    """Return the pages blocked by a captcha or a traffic check, with the ``reason``."""
    reason = block_reason(col("html"), col("url")).alias("reason")
    return pages.select("page_id", "source", "url", reason).where(
        col("reason").isNotNull()
    )


def blocked_share_by_hour(pages: DataFrame) -> DataFrame:
    """Compute the share of blocked fetches per shop and UTC hour. Supports streaming input."""
    hourly_counts = (
        pages.where(col("source").isNotNull())
        .groupBy("source", utc_hour(col("fetched_at")).alias("hour_start"))
        .agg(count("*").alias("pages"), count_if(_is_blocked()).alias("blocked"))
    )
    return hourly_counts.withColumn("blocked_share", col("blocked") / col("pages"))


def crawl_health(
    pages: DataFrame, shops: DataFrame, selector_rules: DataFrame
) -> DataFrame:
    """Count fetch outcomes and extracted cards per shop and UTC day.

    A rise in blocked suggests a ban, and a rise in no_cards suggests a layout change.
    """
    succeeded = col("status").eqNullSafe(200) & col("html").isNotNull()
    failure_reason = when(_is_blocked(), "blocked").when(~succeeded, "failed")
    classified = with_shop(pages, shops).withColumn("problem", failure_reason)
    scan_input = classified.select(
        "source",
        utc_day(col("fetched_at")).alias("day"),
        "problem",
        "layout",
        when(col("problem").isNull(), col("html")).alias("html"),
    )
    card_count = size("cards")
    outcome = coalesce(
        "problem", when(card_count > 0, "productive").otherwise("no_cards")
    )
    return (
        scan_pages(scan_input, load_rules(selector_rules, ["card"]))
        .groupBy("source", "day")
        .agg(
            count("*").alias("pages"),
            *[count_if(outcome == name).alias(name) for name in PAGE_OUTCOMES],
            F.sum(card_count).alias("cards"),
        )
    )


def rule_usage(
    pages: DataFrame, shops: DataFrame, selector_rules: DataFrame
) -> DataFrame:
    """Count, per shop and layout rule, the eligible pages or cards and those that used the rule."""
    fetched = fetched_pages(pages, shops).select("source", "layout", "html")
    scanned = scan_pages(fetched, load_rules(selector_rules))
    # Each page also counts once under a null rule_no, which gives the totals in the same pass.
    rule_no = explode(array_append("rules", lit(None).cast("long")))
    rule_counts = checkpoint(
        scanned.select("source", size("cards").alias("cards"), rule_no.alias("rule_no"))
        .groupBy("source", "rule_no")
        .agg(count("*").alias("times"), F.sum("cards").alias("cards"))
    )
    totals = rule_counts.where("rule_no IS NULL").selectExpr(
        "source", "times AS pages", "cards"
    )
    hit_counts = rule_counts.selectExpr("source", "rule_no", "times AS wins")
    is_page_rule = col("field_name").isin("card", "next")
    eligible_count = when(is_page_rule, col("pages")).otherwise(col("cards"))
    return (
        shops.join(selector_rules, "layout")
        .join(totals, "source", "left")
        .join(hit_counts, ["source", "rule_no"], "left")
        .select(
            "source", "rule_no", "field_name", eligible_count.alias("chances"), "wins"
        )
        .fillna(0)
    )


def unfetched_pages(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the urls for which every attempt in a crawl failed, with a ``retry`` flag."""
    attempts = pages.groupBy("crawl_id", "source", "url").agg(
        count("*").alias("attempts"),
        count_if(col("status") == 200).alias("successes"),
        F.max(struct("fetched_at", "page_id", "status")).alias("last"),
    )
    status = col("last.status")
    is_retryable = status.isNull() | status.isin(*RETRY_STATUSES)
    return with_shop(attempts.where(col("successes") == 0), shops).select(
        "crawl_id",
        "source",
        "url",
        "attempts",
        status.alias("last_status"),
        col("last.fetched_at").alias("last_fetched_at"),
        ((col("attempts") < col("max_retries")) & is_retryable).alias("retry"),
    )


def trace_category_pagination(
    pages: DataFrame,
    shops: DataFrame,
    shop_categories: DataFrame,
    selector_rules: DataFrame,
) -> DataFrame:
    """Return one row per page reached by following next links from a category's first page.

    ``stop`` is set on a path's last page: limit (max_pages reached), last (no next link), missing
    (the linked page wasn't saved in this crawl) or loop (the linked page was already visited).

    Uses pointer jumping: every page stores the path starting at it, and each iteration appends the
    path of the page that follows. Paths double in length, so 1,000 pages take ten iterations.
    """
    start_pages = (
        shop_categories.join(shops, "source")
        .groupBy("source", concat("base_url", "url_path").alias("url"))
        .agg(min_by("category", "entry_no").alias("category"))
    )
    links = _page_links(pages, shops, selector_rules)
    stop_reason = when(col("next_url").isNull(), "last").when(
        col("next_id").isNull(), "missing"
    )
    with_category = join_lookup(links, start_pages, ["source", "url"], "left")
    initial_paths = _truncate_pagination_paths(
        with_category, array("page_id"), stop_reason, col("next_id")
    )

    is_start_page = col("category").isNotNull()
    with scratch_folder(pages.sparkSession) as scratch:
        paths = checkpoint_iteration(initial_paths, scratch)
        while not paths.where(is_start_page & col("stop").isNull()).isEmpty():
            suffix = struct("trail", "stop", "next_id").alias("onward")
            suffix_lookup = paths.select(col("page_id").alias("next_id"), suffix)
            extended_paths = _truncate_pagination_paths(
                join_lookup(paths, suffix_lookup, ["next_id"], "left"),
                coalesce(concat("trail", "onward.trail"), "trail"),
                coalesce("stop", "onward.stop"),
                col("onward.next_id"),
            )
            paths = checkpoint_iteration(extended_paths, scratch)
        category_paths = checkpoint(paths.where(is_start_page))

    exploded = category_paths.select("*", posexplode("trail").alias("index", "reached"))
    page_no = col("index") + 1
    return exploded.select(
        col("page_id").alias("start_page_id"),
        page_no.alias("page_no"),
        col("reached").alias("page_id"),
        "category",
        when(page_no == size("trail"), col("stop")).alias("stop"),
    )


def _page_links(
    pages: DataFrame, shops: DataFrame, selector_rules: DataFrame
) -> DataFrame:
    """Return the first fetch of each url per crawl, with the next page's url and id."""
    page_key = ["crawl_id", "source", "url"]
    fetched = fetched_pages(pages, shops).select(
        "page_id", *page_key, "max_pages", "base_url", "layout", "html"
    )
    link = col("next")
    next_url = when(link.startswith("/"), concat("base_url", link)).otherwise(link)
    scanned = scan_pages(fetched, load_rules(selector_rules, ["next"])).select(
        "page_id", *page_key, "max_pages", next_url.alias("next_url")
    )
    deduplicated = checkpoint(first_per_key(scanned, page_key, ["page_id"]))
    targets = deduplicated.selectExpr(
        "crawl_id", "source", "url AS next_url", "page_id AS next_id"
    )
    return join_lookup(
        deduplicated, targets, ["crawl_id", "source", "next_url"], "left"
    )


def _truncate_pagination_paths(
    pages: DataFrame, visited: Column, stop_reason: Column, next_id: Column
) -> DataFrame:
    """Truncate paths at the shop's page limit or first cycle. Set ``stop`` on finished paths."""
    limit = greatest("max_pages", lit(1))
    distinct_pages = array_distinct(visited)
    stop_reason = (
        when(size(distinct_pages) >= limit, "limit")
        .when(size(distinct_pages) < size(visited), "loop")
        .otherwise(stop_reason)
    )
    return pages.select(
        "page_id",
        "category",
        "max_pages",
        F.slice(distinct_pages, 1, limit).alias("trail"),
        stop_reason.alias("stop"),
        when(stop_reason.isNull(), next_id).alias("next_id"),
    )
