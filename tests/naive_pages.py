"""Naive reference implementation of page extraction, using the standard library HTML parser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.support import read_table_rows


@dataclass(eq=False)
class Element:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self) -> str:
        return "".join(
            c.strip() if isinstance(c, str) else c.text() for c in self.children
        )

    def select(self, selector: str) -> list["Element"]:
        parts = re.findall(r"(?:\[.*?\]|\S)+", selector)
        return [element for element in self.descendants() if element.matches(parts)]

    def first(self, *selectors: str) -> "Element | None":
        return next(
            (match for selector in selectors for match in self.select(selector)), None
        )

    def matches(self, parts: list[str]) -> bool:
        tag, *classes = re.sub(r"\[.*?\]", "", parts[-1]).split(".")
        if self.parent is None or tag not in ("", self.tag):
            return False
        if not set(classes) <= set(self.attributes.get("class", "").split()):
            return False
        for name, wildcard, expected in re.findall(
            r"\[([\w-]+)(\*?)='(.*?)'\]", parts[-1]
        ):
            value = self.attributes.get(name)
            if value is None or not (
                expected in value if wildcard else expected == value
            ):
                return False
        ancestor = self.parent
        while (
            len(parts) > 1 and ancestor is not None and not ancestor.matches(parts[:-1])
        ):
            ancestor = ancestor.parent
        return ancestor is not None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element()]

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in attrs}, self.path[-1]
        )
        if tag not in ("script", "style"):
            self.path[-1].children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def extract_field(
    scope: Element, rules: list[dict], field_name: str
) -> tuple[int | None, object]:
    """Return (rule_no, value) for the field's first matching rule, or (None, None)."""
    for rule in sorted(rules, key=lambda rule: rule["rule_no"]):
        elements = (
            scope.select(rule["selector"]) if rule["field_name"] == field_name else []
        )
        if field_name == "card" and elements:
            return rule["rule_no"], elements
        for element in elements:
            attribute = rule["attr_name"]
            value = (
                element.attributes.get(attribute, "") if attribute else element.text()
            )
            match = re.search(rule["value_regex"] or "(?s)(.*)", value)
            if match and match[1]:
                return rule["rule_no"], match[1]
    return None, None


def iter_shop_pages(data_dir: str, only_fetched: bool = True) -> Iterator[dict]:
    """Yield pages of known shops by page_id, with shop config, selector rules and parsed HTML."""
    shops = {shop["source"]: shop for shop in read_table_rows(data_dir, "shops")}
    rules = read_table_rows(data_dir, "selector_rules")
    for page in sorted(
        read_table_rows(data_dir, "listing_pages"), key=lambda page: page["page_id"]
    ):
        shop = shops.get(page["source"])
        if shop and (
            not only_fetched or page["status"] == 200 and page["html"] is not None
        ):
            layout_rules = [rule for rule in rules if rule["layout"] == shop["layout"]]
            yield {
                **page,
                **shop,
                "rules": layout_rules,
                "tree": parse(page["html"] or ""),
            }


def parse_number(text: str | None) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def parse_price(text: str | None) -> float | None:
    return parse_number(re.sub("[^0-9.]", "", text or ""))


def parse_review_count(text: str | None) -> int | None:
    cleaned = (text or "").replace(",", "").strip("()")
    return (
        None
        if text is None
        else int(cleaned) if re.fullmatch("[+-]?[0-9]+", cleaned) else 0
    )


def scraped_records(data_dir: str) -> list[dict]:
    """Extract records using the configured selector rules, in page and card order."""
    records = []
    for page in iter_shop_pages(data_dir):
        layout, rules = page["layout"], page["rules"]
        for card_no, card in enumerate(
            extract_field(page["tree"], rules, "card")[1] or [], 1
        ):
            fields = (
                "title",
                "url",
                "img_url",
                "price",
                "whole",
                "fraction",
                "rating",
                "reviews",
            )
            title, url, img_url, price, whole, fraction, rating, reviews = [
                extract_field(card, rules, name)[1] for name in fields
            ]
            price = parse_price(
                price or whole and ".".join(filter(None, [whole, fraction]))
            )
            valid_by_layout = {
                "A": True,
                "B": title and "results for" not in title,
                "C": title and price is not None,
                "D": title and url,
            }
            if valid_by_layout[layout]:
                records.append(
                    {
                        **{
                            name: page[name]
                            for name in ("page_id", "source", "category")
                        },
                        "card_no": card_no,
                        "title": title,
                        "price": price,
                        "rating": -1.0 if layout in "BC" else parse_number(rating),
                        "review_count": (
                            -1 if layout in "BC" else parse_review_count(reviews)
                        ),
                        "url": (
                            page["base_url"] + url if url and layout in "AC" else url
                        ),
                        "img_url": img_url,
                        "scraped_at": page["fetched_at"],
                    }
                )
    return records


def deduplicate_by_url(records: list[dict]) -> list[dict]:
    return list({record["url"]: record for record in reversed(records)}.values())


def select_columns(records: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(record[name] for name in columns) for record in records]
