"""Test record extraction on synthetic pages and against a naive reference on the sample pages."""

import re

import pytest

from shelfmill.operators.extraction import (
    extract_layout,
    extract_products,
    normalize_cards,
)
from shelfmill.queries import pages as page_queries
from shelfmill.schemas import CARD_TEXT_SCHEMA, SELECTOR_RULE_SCHEMA, SHOP_SCHEMA
from tests import naive_pages as naive
from tests.support import (
    assert_same_rows,
    make_df,
    make_pages,
    get_physical_plan,
    collect_rows,
    make_shops,
)

EXTRACTED_COLUMNS = (
    "card_no",
    "title",
    "price",
    "rating",
    "review_count",
    "url",
    "img_url",
)


def extract_rows(spark, layout: str, html: str) -> list[tuple]:
    pages_df = make_pages(spark, {"source": layout.lower(), "html": html})
    return collect_rows(
        extract_layout(pages_df, make_shops(spark), layout), *EXTRACTED_COLUMNS
    )


def test_layout_a_prefers_inner_block_and_keeps_empty_cards(spark):
    make_card = "<div data-component-type='s-search-result'>{}</div>".format
    full_html = """
        <span class="a-offscreen">$1.00</span><span class="a-icon-alt">4.5 of 5</span>
        <div class="sg-col-inner"><h2><a href="/dp/1"><span>Desk lamp</span></a></h2>
          <img class="s-image" src="lamp.jpg"><span class="a-icon-alt">Member deal</span>
          <span class="a-price-whole">1,123</span><span class="a-price-fraction">99</span>
          <span class="a-size-base s-underline-text">(1.2K)</span></div>"""
    outer_html = """<a href="/x/dp/2"><h2><span>Not inner</span></h2></a>
               <b class="a-offscreen">Was $9</b><b class="a-offscreen">€ 7.50</b>"""
    assert extract_rows(
        spark, "A", make_card(full_html) + make_card(outer_html) + make_card("")
    ) == [
        (1, "Desk lamp", 1123.99, 4.5, 0, "https://a.example/dp/1", "lamp.jpg"),
        (2, None, 7.5, None, None, "https://a.example/x/dp/2", None),
        (3, None, None, None, None, None, None),
    ]


def test_layout_b_drops_headings_and_preserves_card_numbers(spark):
    template = "<li class='s-item'><p class='s-item__title'>{}</p><p class='s-item__price'>{}</p></li>"
    cards = [
        ("9 results for mugs", ""),
        (" ", "$1"),
        ("Results For you", "$1.00 to $2.00"),
    ]
    html = "".join(template.format(*texts) for texts in cards)
    assert extract_rows(spark, "B", html) == [
        (3, "Results For you", None, -1, -1, None, None)
    ]


def test_layout_c_requires_title_and_price(spark):
    template = """<li class="product_wrapper"><div class="h2"><a {}>{}</a></div>
              <div class="price_wrapper"><div class="price">{}</div></div></li>"""
    cards = [
        ("href='/p/1'", "Mouse", "Save 5 <span itemprop='price'>$1,999.99</span>"),
        ("", "Pad", "Now $8"),
        ("href='/p/3'", "Cable", "4 <span itemprop='price'>Ask</span>"),
        ("href='/p/4'", "", "$3"),
    ]
    assert extract_rows(
        spark, "C", "".join(template.format(*texts) for texts in cards)
    ) == [
        (1, "Mouse", 1999.99, -1, -1, "https://c.example/p/1", None),
        (2, "Pad", 8.0, -1, -1, None, None),
    ]


def test_layout_d_tries_fallback_selectors_in_order(spark):
    html = """
        <p class="product-item"><a class="item-title" href="x">Other design</a></p>
        <div class="item-container"><b class="item-title">Laptop</b><h3><a href="l">More</a></h3>
          <a class="item-img"><img src="" data-src="l.jpg"></a><a class="item-rating rating-4"></a>
          <span class="item-rating-num">(1,022)</span>
          <p class="price-current"><strong>1,000</strong></p></div>
        <div class="item-container"><b class="item-title">No link</b></div>"""
    assert extract_rows(spark, "D", html) == [
        (1, "Laptop", 1000.0, 4.0, 1022, "l", "l.jpg")
    ]


def test_extracts_new_layout_from_config_and_tolerates_invalid_pages(spark):
    shops_df = spark.createDataFrame(
        [("e", "E", "https://e.example", 1, 1)], SHOP_SCHEMA
    )
    rules = [
        (1, "E", "card", "p", None, None),
        (2, "E", "price", "b", None, "([0-9.]+)"),
    ]
    valid = {"source": "e", "html": "<p><b>only 3.50 today</b></p>"}
    # Deliberately malformed: the character entity exceeds Python's int conversion digit limit.
    malformed = {
        "source": "e",
        "html": f"<p><b>&#{'9' * 5000};</b></p><p><b>&#0000000055;</b></p>",
    }
    skipped = [valid | {"status": 500}, valid | {"html": None}, valid | {"source": "E"}]
    pages_df = make_pages(spark, malformed, *skipped, valid | {"source": None}, valid)
    records_df = extract_products(
        pages_df, shops_df, spark.createDataFrame(rules, SELECTOR_RULE_SCHEMA)
    )
    assert collect_rows(records_df, "page_id", "price") == [
        (1, None),
        (1, 7.0),
        (6, 3.5),
    ]


def test_pages_are_parsed_once_and_not_shuffled_by_shop(spark):
    plan = get_physical_plan(
        extract_layout(make_pages(spark, {}), make_shops(spark), "A")
    )
    assert len(re.findall(r"\) MapInArrow", plan)) == 1
    assert "hashpartitioning" not in plan


def test_extract_layout_rejects_unknown_layout(spark):
    with pytest.raises(ValueError, match="layout 'E'"):
        extract_layout(make_pages(spark), make_shops(spark), "E")


def get_text(element):
    return element and element.text()


def get_attribute(element, name):
    return element and element.attributes.get(name)


def prepend_base_url(page, href):
    return None if href is None else page["base_url"] + href


def naive_extract_a(page):
    def extract_price(scope):
        texts = [element.text() for element in scope.select(".a-offscreen")]
        parts = [
            get_text(scope.first(name))
            for name in (".a-price-whole", ".a-price-fraction")
        ]
        fallback = parts[0] and ".".join(filter(None, parts))
        return next(
            (text for text in texts if re.match(r"[$€£]\s?[0-9]", text)), fallback
        )

    def extract_rating(scope):
        selectors = [
            "i.a-icon-star-mini span.a-icon-alt",
            "i.a-icon-star span.a-icon-alt",
        ]
        elements = scope.first(*selectors, ".a-icon-alt"), scope.first(
            "span.a-size-small.a-color-base"
        )
        return next(
            filter(None, [re.match("[0-9.]*", get_text(e) or "")[0] for e in elements]),
            None,
        )

    for card in page["tree"].select("div[data-component-type='s-search-result']"):
        inner = card.first("div.sg-col-inner") or naive.Element()
        reviews_element = inner.first(
            "div[data-cy='reviews-block'] span.a-size-small.puis-normal-weight-text",
            "span.a-size-base.s-underline-text",
        )
        link = inner.first("h2 a") or card.first("a[href*='/dp/']")
        yield (
            get_text(inner.first("h2 span")),
            naive.parse_price(extract_price(inner) or extract_price(card)),
            naive.parse_number(extract_rating(inner) or extract_rating(card)),
            naive.parse_review_count(get_text(reviews_element)),
            prepend_base_url(page, get_attribute(link, "href")),
            get_attribute(inner.first("img.s-image"), "src"),
        )


def naive_extract_b(page):
    for card in page["tree"].select("li.s-item"):
        title = get_text(card.first(".s-item__title"))
        price = naive.parse_price(get_text(card.first(".s-item__price")))
        url = get_attribute(card.first("a.s-item__link"), "href")
        img_url = get_attribute(card.first(".s-item__image-img"), "src")
        yield title and "results for" not in title and (
            title,
            price,
            -1,
            -1,
            url,
            img_url,
        )


def naive_extract_c(page):
    for card in page["tree"].select("li.product_wrapper"):
        link = card.first(".h2 a")
        price_element = card.first(
            ".price_wrapper .price span[itemprop='price']", ".price_wrapper .price"
        )
        price_text = get_text(price_element) or ""
        price = naive.parse_price(next(iter(re.findall("[0-9,.]+", price_text)), None))
        url = prepend_base_url(page, get_attribute(link, "href"))
        img_url = get_attribute(card.first(".image2 img"), "src")
        yield get_text(link) and price is not None and (
            link.text(),
            price,
            -1,
            -1,
            url,
            img_url,
        )


def naive_extract_d(page):
    def find_first(card, selectors, attribute=None):
        elements = [
            element for selector in selectors for element in card.select(selector)
        ]
        texts = [
            get_attribute(e, attribute) if attribute else e.text() for e in elements
        ]
        return next(filter(None, texts), "")

    card_selectors = [
        "div.item-cell",
        ".item-container",
        "[data-testid='product-item']",
        ".product-item",
    ]
    title_selectors = ["a.item-title", ".item-title", "h3 a", ".product-title"]
    whole_selectors = [
        "li.price-current strong",
        ".price-current strong",
        ".price .price-main",
    ]
    fraction_selectors = [
        "li.price-current sup",
        ".price-current sup",
        ".price .price-decimal",
    ]
    for card in next(filter(None, map(page["tree"].select, card_selectors)), []):
        whole = find_first(card, whole_selectors)
        fraction = find_first(card, fraction_selectors)
        price_text = f"{whole.replace(',', '')}.{fraction.lstrip('.') or '00'}"
        rating_match = re.search(
            "rating-([0-9]+)", find_first(card, ["a.item-rating"], "class")
        )
        reviews_match = re.search(
            r"\([0-9,]+\)", find_first(card, ["span.item-rating-num"])
        )
        image_rules = [
            ("a.item-img img", "src"),
            ("a.item-img img", "data-src"),
            ("img", "src"),
        ]
        title = find_first(card, title_selectors)
        url = find_first(card, title_selectors, "href")
        record = (
            title,
            float(price_text) if re.fullmatch(r"[0-9]+\.[0-9]+", price_text) else None,
            rating_match and float(rating_match[1]),
            reviews_match and naive.parse_review_count(reviews_match[0]),
            url,
            next(
                filter(
                    None,
                    [
                        find_first(card, [selector], attr)
                        for selector, attr in image_rules
                    ],
                ),
                None,
            ),
        )
        yield title and url and record


@pytest.mark.parametrize(
    ("layout", "query", "read_naively"),
    [
        ("A", page_queries.extract_layout_a, naive_extract_a),
        ("B", page_queries.extract_layout_b, naive_extract_b),
        ("C", page_queries.extract_layout_c, naive_extract_c),
        ("D", page_queries.extract_layout_d, naive_extract_d),
    ],
)
def test_built_in_layouts_match_reference(spark, data_dir, layout, query, read_naively):
    expected = [
        (page["page_id"], card_no, *record)
        for page in naive.iter_shop_pages(data_dir)
        if page["layout"] == layout
        for card_no, record in enumerate(read_naively(page), 1)
        if record
    ]
    assert expected
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


def test_price_is_null_without_integer_part(spark):
    price_parts = [[None, "99"], [" ", "99"], ["4", None], ["4", "99"]]
    cards = [
        {"card_id": n, "source": "a", "price_pieces": parts}
        for n, parts in enumerate(price_parts)
    ]
    normalized_df = normalize_cards(
        make_df(spark, CARD_TEXT_SCHEMA, cards), make_shops(spark)
    )
    assert collect_rows(normalized_df, "card_id", "price") == [
        (0, None),
        (1, None),
        (2, 4.0),
        (3, 4.99),
    ]
