"""Test crawl reports against reference implementations, and pagination on synthetic link graphs."""

from collections import Counter, defaultdict

from shelfmill.functions import blocking
from shelfmill.operators.crawl import (
    PAGE_OUTCOMES,
    trace_category_pagination,
    unfetched_pages,
)
from shelfmill.queries import pages as page_queries
from shelfmill.schemas import SELECTOR_RULE_SCHEMA, SHOP_CATEGORY_SCHEMA
from tests.naive_pages import extract_field, iter_shop_pages
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_pages,
    collect_rows,
    make_shops,
    read_table_rows,
)


def test_crawl_health_matches_reference(spark, data_dir):
    daily_counts = defaultdict(Counter)
    for page in iter_shop_pages(data_dir, only_fetched=False):
        html, counts = (
            page["html"] or "",
            daily_counts[page["source"], page["fetched_at"].date()],
        )
        cards = extract_field(page["tree"], page["rules"], "card")[1]
        counts["pages"] += 1
        if (
            any(marker in html for marker in blocking.CAPTCHA_MARKERS)
            or any(marker in html.lower() for marker in blocking.TRAFFIC_CHECK_MARKERS)
            or blocking.CHALLENGE_PATH in page["url"]
        ):
            counts["blocked"] += 1
        elif page["status"] != 200 or page["html"] is None:
            counts["failed"] += 1
        elif cards:
            counts.update(productive=1, cards=len(cards))
        else:
            counts["no_cards"] += 1
    columns = ("pages", *PAGE_OUTCOMES, "cards")
    expected = [
        (*key, *[counts[name] for name in columns])
        for key, counts in daily_counts.items()
    ]
    assert_same_rows(
        collect_rows(page_queries.crawl_health_by_day(spark, data_dir)), expected
    )


def test_selector_usage_matches_reference(spark, data_dir):
    attempts, hits = Counter(), Counter()
    for page in iter_shop_pages(data_dir):
        cards = extract_field(page["tree"], page["rules"], "card")[1] or []
        for field in {rule["field_name"] for rule in page["rules"]}:
            for scope in [page["tree"]] if field in ("card", "next") else cards:
                attempts[page["source"], field] += 1
                hits[page["source"], extract_field(scope, page["rules"], field)[0]] += 1
    expected = [
        (source, rule_no, field, attempts[source, field], hits[source, rule_no])
        for source, layout, *_ in map(dict.values, read_table_rows(data_dir, "shops"))
        for rule_no, rule_layout, field, *_ in map(
            dict.values, read_table_rows(data_dir, "selector_rules")
        )
        if layout == rule_layout
    ]
    assert_same_rows(
        collect_rows(page_queries.selector_usage(spark, data_dir)), expected
    )


def test_pagination_matches_reference(spark, data_dir):
    pages_by_key, expected = {}, []
    for page in iter_shop_pages(data_dir):
        pages_by_key.setdefault((page["crawl_id"], page["source"], page["url"]), page)
    entries = sorted(
        read_table_rows(data_dir, "shop_categories"),
        key=lambda entry: -entry["entry_no"],
    )
    categories = {
        (entry["source"], entry["url_path"]): entry["category"] for entry in entries
    }
    for (crawl_id, source, url), page in pages_by_key.items():
        base_url = page["base_url"]
        visited = []
        stop_reason = None
        category = url.startswith(base_url) and categories.get(
            (source, url.removeprefix(base_url))
        )
        while category and not stop_reason:
            visited.append(page["page_id"])
            link = extract_field(page["tree"], page["rules"], "next")[1] or ""
            max_pages = page["max_pages"]
            page = pages_by_key.get(
                (crawl_id, source, base_url + link if link.startswith("/") else link)
            )
            conditions = {
                "limit": len(visited) >= max_pages,
                "last": not link,
                "missing": page is None,
                "loop": page and page["page_id"] in visited,
            }
            stop_reason = next(
                (reason for reason, applies in conditions.items() if applies), None
            )
            expected.append(
                (visited[0], len(visited), visited[-1], category, stop_reason)
            )
    assert expected
    assert_same_rows(
        collect_rows(page_queries.follow_pagination(spark, data_dir)), expected
    )


def collect_crawl_paths(
    spark, links: list[tuple[int, str, str | None]], max_pages: int
) -> dict:
    """Map start pages to [*page_ids, stop_reason], given (crawl_id, path, next_path) links."""
    rows = [
        {
            "crawl_id": crawl_id,
            "url": f"https://a.example{path}",
            "html": f"<a href='{next_path or ''}'>",
        }
        for crawl_id, path, next_path in links
    ]
    categories_df = spark.createDataFrame(
        [(1, "a", "mugs", "/1"), (2, "a", "cups", "/x")], SHOP_CATEGORY_SCHEMA
    )
    rules_df = spark.createDataFrame(
        [(1, "A", "next", "a", "href", None)], SELECTOR_RULE_SCHEMA
    )
    crawl_paths = defaultdict(list)
    steps_df = trace_category_pagination(
        make_pages(spark, *rows), make_shops(spark, max_pages), categories_df, rules_df
    )
    for start_page_id, _, page_id, _, stop_reason in collect_rows(steps_df):
        crawl_paths[start_page_id] += (
            [page_id, stop_reason] if stop_reason else [page_id]
        )
    return crawl_paths


def test_pagination_reports_each_stop_reason(spark, either_way):
    links = [(1, f"/{n}", f"/{n + 1}") for n in range(1, 8)]
    links += [(2, "/1", "/2"), (2, "/2", None), (2, "/2", "/1"), (2, "/x", "/2")]
    links += [(3, "/1", "https://a.example/2"), (3, "/2", "/3"), (3, "/3", "/2")]
    links += [(4, "/1", "/2"), (5, "/1", "/1")]
    assert collect_crawl_paths(spark, links, max_pages=5) == {
        1: [1, 2, 3, 4, 5, "limit"],
        8: [8, 9, "last"],
        11: [11, 9, "last"],
        12: [12, 13, 14, "loop"],
        15: [15, "missing"],
        16: [16, "loop"],
    }


def test_pagination_detects_long_cycle_without_page_limit(spark):
    links = [(1, f"/{n}", f"/{n % 70 + 1}") for n in range(1, 71)]
    assert collect_crawl_paths(spark, links, max_pages=2**31 - 1) == {
        1: [*range(1, 71), "loop"]
    }


def test_retries_only_transient_failures_with_attempts_remaining(spark):
    statuses = {
        "ok": [503, 200],
        "gone": [404],
        "silent": [404, None],
        "worn": [503] * 3,
    }
    attempts = [
        {"url": url, "status": status} for url in statuses for status in statuses[url]
    ]
    late_arrival = {"url": "gone", "status": 503, "fetched_at": make_timestamp(2)}
    other_crawl = {"url": "ok", "status": 429, "crawl_id": 2}
    unfetched_df = unfetched_pages(
        make_pages(spark, *attempts, late_arrival, other_crawl), make_shops(spark)
    )
    assert collect_rows(unfetched_df, "url", "attempts", "last_status", "retry") == [
        ("gone", 2, 404, False),
        ("ok", 1, 429, True),
        ("silent", 2, None, True),
        ("worn", 3, 503, False),
    ]
