"""Tests for PageParser on synthetic and malformed HTML."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.functions.markup import PageParser, Rule
from tests.naive_pages import extract_field, parse


def values(html: str, *rules: Rule) -> list:
    return [
        card.get("v")
        for card in PageParser([Rule("card", "li"), *rules])(html)["cards"]
    ]


def test_decodes_entities_and_trims_text_nodes():
    html = "<li><b> A&nbsp;<i>&amp;\n</i><!-- x --> 1 < 2 <script>y</script></b></li>"
    assert values(html, Rule("v", "b")) == ["A&1 < 2"]


def test_ignores_tags_in_scripts_styles_and_comments():
    assert (
        values("<SCRIPT>'<li>'</SCRIPT><style><li></style><!-- <li> --><!-- <li>") == []
    )


def test_accepts_any_tag_case_and_attribute_quoting():
    html = """<LI><A HREF=/a/><li><a href = 'b>"'><li><a x="href=no" href="c&amp;d" href=e>"""
    assert values(html, Rule("v", "a", "href")) == ["/a/", 'b>"', "c&d"]


def test_closes_open_elements_and_drops_truncated_tag_at_eof():
    assert values('<li><b>one<i>two<a href="x', Rule("v", "b")) == ["onetwo"]


def test_extraction_is_scoped_to_each_card():
    assert values("<b>0</b><li></li><b>1</b><li><b>2</b></li>", Rule("v", "b")) == [
        None,
        "2",
    ]


def test_falls_back_to_later_elements_then_later_rules():
    rules = Rule("v", "b", value_regex="([0-9]+)"), Rule("v", "i")
    html = "<li><i>x</i><b>a</b><b>b7</b></li><li><b>a</b><i>y</i></li>"
    assert values(html, *rules) == ["7", "y"]


def test_reports_applied_rule_for_each_card():
    rules = [
        Rule("card", "li", rule_no=1),
        Rule("v", "b", rule_no=2),
        Rule("v", "i", rule_no=3),
    ]
    result = PageParser(rules)(
        "<li><i>x</i></li><li><i>x</i><b>y</b><b>z</b></li><li></li>"
    )
    assert sorted(result["rules"]) == [1, 2, 3]


def test_first_only_accepts_an_empty_value():
    rules = Rule("v", "b", first_only=True), Rule("v", "i")
    assert values("<li><b> </b><b>x</b><i>y</i></li><li><i>y</i></li>", *rules) == [
        "",
        "y",
    ]


def test_within_searches_only_the_first_block():
    html = "<li><b>out</b><p></p><p><b>second</b></p></li><li><p><b>in</b></p></li>"
    assert values(html, Rule("v", "b", within="p")) == [None, "in"]


@pytest.mark.parametrize(
    "selector", ["", "a > b", "#id", "a:first-child", "a, b", "[x]"]
)
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        PageParser([Rule("card", selector)])


def test_value_regex_requires_capture_group():
    with pytest.raises(ValueError, match="no group"):
        PageParser([Rule("v", "b", value_regex="[0-9]+")])


@pytest.mark.parametrize(
    "piece", ["<a b='", "<a =", "<!--", "<script ", "<", "</b><a>"]
)
def test_parses_pathological_markup_within_time_limit(piece):
    start_time = time.perf_counter()
    values(piece * 50_000, Rule("v", "a b"))
    assert time.perf_counter() - start_time < 5


HTML_FRAGMENTS = st.sampled_from(
    [
        "<div>",
        "<DIV class='x y'>",
        "<p class=x>",
        '<p class="y" k="a b">',
        "<b k=ab>",
        "<p/>",
    ]
    + ["</div>", "</p>", "</B>", "<img class=x k='b'>", "<br>", "<!-- <p> -->"]
    + ["<script><p class=x></script>", "word", " 12 ", "&nbsp;&lt;", "\n"]
)
PAGES = st.lists(HTML_FRAGMENTS, min_size=40, max_size=90).map("".join)
SELECTOR_STEPS = st.sampled_from(
    ["div", "p", "b", ".x", "div.x.y", "p.y", "[k='a b']", "[k*='b']"]
)
SELECTORS = st.lists(SELECTOR_STEPS, min_size=1, max_size=3).map(" ".join)
EXTRACTION_RULES = st.tuples(
    SELECTORS, st.sampled_from([None, "k"]), st.sampled_from([None, "([0-9]+)"])
)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(PAGES, SELECTOR_STEPS, st.lists(EXTRACTION_RULES, min_size=2, max_size=5))
def test_parser_matches_reference_tree_search(html, card_selector, rule_specs):
    rules = [Rule("card", card_selector)]
    rules += [Rule("v", *spec, rule_no=n) for n, spec in enumerate(rule_specs, 1)]
    rule_rows = [rule._asdict() for rule in rules]
    expected = [
        extract_field(card, rule_rows, "v")
        for card in parse(html).select(card_selector)
    ]
    result = PageParser(rules)(html)
    assert [card.get("v") for card in result["cards"]] == [
        value for _, value in expected
    ]
    assert sorted(result["rules"][1:]) == sorted(
        rule_no for rule_no, _ in expected if rule_no
    )
