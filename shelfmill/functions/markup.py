"""Extract text from an HTML page using selector rules.

This is the only extraction step with no built-in Spark function. It returns raw strings, which
column expressions then parse into prices, ratings and links. Each page is parsed in a single
pass over its tags, without building a DOM tree.
"""

import html
import re
from bisect import bisect
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

# The characters with the Unicode property White_Space.
UNICODE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Only start and end tags are captured. Comments, scripts, styles and declarations are skipped.
_MARKUP = re.compile(
    r"""<(?: script(?=[\s/>]).*?(?:</script[^>]*>|\Z)
           | style(?=[\s/>]).*?(?:</style[^>]*>|\Z)
           | (/?[a-z] [^>=]* (?:=\s*(?:"[^"]*"|'[^']*')? [^>=]*)* >?)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_SKIPPED, _START, _EMPTY, _END = range(4)

# A tag may contain an inline image, so the tag cache is bounded by size as well as entry count.
_MAX_CACHED_CHARS = 2**21

# A selector step matches a single element, e.g. a.title[href*='/item/'].
_SELECTOR_CONDITION = r"""\.([\w-]+)|\[([\w:-]+)(\*?)=(?:'([^']*)'|"([^"]*)")\]"""
_SELECTOR_STEP = re.compile(
    rf"(?=\S)([a-zA-Z][\w-]*)?((?:{_SELECTOR_CONDITION})*)(?:\s+|\Z)"
)


def unescape(text: str) -> str:
    """Decode HTML entities, including numeric entities of any length."""
    if "&#" in text:
        # Eight digits already exceed the Unicode range; thousands hit Python's int parsing limit.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


class Rule(NamedTuple):
    """Extraction rule for a field in a layout. The first rule to yield a value takes precedence.

    ``selector`` supports tag names, .class, [a='v'], [a*='v'] and the descendant combinator. A rule
    reads ``attr_name`` (or the text, if unset) from matching elements, extracts group 1 of
    ``value_regex`` if given, and yields the first non-empty value.
    With ``first_only``, the first matching element determines the field even if it has no value.
    With ``within``, the search is scoped to the card's first element matching that selector.
    """

    field_name: str
    selector: str
    attr_name: str | None = None
    value_regex: str | None = None
    first_only: bool = False
    within: str | None = None
    rule_no: int = 0


class ParsedPage(NamedTuple):
    """A parsed HTML page. Elements are identified by the position of their start tag."""

    texts: list[str]
    tags: list[tuple[int, str, int, dict[str, str]]]
    matches: dict[str, list[int]]
    ends: dict[int, int]

    def find(self, selector: str, parents: list[int]) -> list[list[int]]:
        """Return each parent's matching descendants in document order. Use -1 for the page root."""
        positions = self.matches.get(selector, [])
        ends = self.ends
        num_tags = len(self.tags)
        return [
            positions[
                bisect(positions, parent) : bisect(
                    positions, ends.get(parent, num_tags)
                )
            ]
            for parent in parents
        ]

    def read(self, element: int, rule: Rule) -> str | None:
        """Extract a value from an element using the given rule."""
        if rule.attr_name is None:
            fragments = self.texts[element : self.ends.get(element)]
            value = "".join(
                [
                    unescape(fragment).strip(UNICODE_SPACE)
                    for fragment in fragments
                    if fragment
                ]
            )
        else:
            value = self.tags[element][-1].get(rule.attr_name.lower())
        if value and rule.value_regex is not None:
            match = re.search(rule.value_regex, value)
            return match and match[1]
        return value

    def settle(
        self, rules: list[Rule], parents: list[int], applied_rule_nos: list[int]
    ) -> list[dict]:
        """Resolve field values per parent, recording the rules used in ``applied_rule_nos``."""
        records = [{} for _ in parents]
        end_of_page = len(self.tags)
        for rule in rules:
            scopes, name = parents, rule.field_name
            if rule.within:
                scopes = [
                    min(positions, default=end_of_page)
                    for positions in self.find(rule.within, parents)
                ]
            for record, elements in zip(records, self.find(rule.selector, scopes)):
                for element in elements:
                    if name in record:
                        break
                    value = self.read(element, rule)
                    if value or rule.first_only:
                        record[name] = value
                        applied_rule_nos.append(rule.rule_no)
        return records


class PageParser:
    """Parse pages using the extraction rules of one layout.

    Each selector step is assigned a bit. As tags open and close, a bitmask tracks which steps the
    next element can match given its ancestors, so all selectors are evaluated in a single pass.
    """

    def __init__(self, rules: list[Rule]):
        self._rules = rules
        self._steps = []
        self._first_steps = 0
        self._last_steps = {}
        for rule in rules:
            if rule.value_regex is not None and not re.compile(rule.value_regex).groups:
                raise ValueError(f"The pattern {rule.value_regex!r} has no group")
            for selector in {rule.selector, rule.within} - {None, *self._last_steps}:
                self._add_selector(selector)
        # Cache tag parsing and matching, since shops repeat the same tags on every card and page.
        self._described_chars = 0
        self._describe = lru_cache(maxsize=8192)(self._describe)
        self._candidate_steps = lru_cache(maxsize=8192)(self._candidate_steps)
        self._completed = lru_cache(maxsize=8192)(self._completed)

    def __call__(self, markup: str) -> dict:
        """Return the page's extracted ``cards``, its ``next`` link and the ``rules`` applied."""
        page = self._scan(markup)
        matched_rules = [rule for rule in self._rules if rule.selector in page.matches]
        value_rules = [
            rule for rule in matched_rules if rule.field_name not in ("card", "next")
        ]
        applied_rule_nos, cards = [], []
        card_rule = next(
            (rule for rule in matched_rules if rule.field_name == "card"), None
        )
        if card_rule is not None:
            applied_rule_nos.append(card_rule.rule_no)
            cards = page.settle(
                value_rules, page.matches[card_rule.selector], applied_rule_nos
            )
        (links,) = page.settle(
            [rule for rule in matched_rules if rule.field_name == "next"],
            [-1],
            applied_rule_nos,
        )
        numbered_cards = [
            {**card, "card_no": card_no} for card_no, card in enumerate(cards, 1)
        ]
        return {
            "cards": numbered_cards,
            "next": links.get("next"),
            "rules": applied_rule_nos,
        }

    def _add_selector(self, selector: str) -> None:
        steps = list(_SELECTOR_STEP.finditer(selector))
        if not steps or "".join(step[0] for step in steps) != selector.lstrip():
            raise ValueError(f"Unsupported selector: {selector!r}")
        self._first_steps |= 1 << len(self._steps)
        for step in steps:
            conditions, bit = re.findall(_SELECTOR_CONDITION, step[2]), 1 << len(
                self._steps
            )
            classes = {name for name, *_ in conditions if name}
            attr_checks = [
                (key.lower(), substring_op, a or b)
                for _, key, substring_op, a, b in conditions
                if key
            ]
            self._steps.append((bit, (step[1] or "").lower(), classes, attr_checks))
            self._last_steps[selector] = bit

    def _candidate_steps(self, name: str, class_attr: str) -> list[tuple[int, list]]:
        """Return the steps matching a tag's name and classes, with pending attribute checks."""
        return [
            (bit, attr_checks)
            for bit, tag, classes, attr_checks in self._steps
            if tag in ("", name) and classes.issubset(class_attr.split())
        ]

    def _completed(self, step_mask: int) -> list[str]:
        return [
            selector
            for selector, last_bit in self._last_steps.items()
            if step_mask & last_bit
        ]

    def _describe(self, tag: str | None) -> tuple[int, str, int, dict[str, str]]:
        """Parse a tag into its kind, name, bitmask of matching steps and attributes."""
        self._described_chars += len(tag or "")
        if tag is None or tag[-1] != ">":
            return _SKIPPED, "", 0, {}
        name_match, *attr_matches = _ATTRIBUTE_PATTERN.findall(tag)
        name = name_match[0].lower()
        if tag[0] == "/":
            return _END, name, 0, {}
        attributes = {
            key.lower(): unescape(a or b or c)
            for key, a, b, c in reversed(attr_matches)
        }
        step_mask = 0
        for bit, attr_checks in self._candidate_steps(
            name, attributes.get("class", "")
        ):
            for key, substring_op, expected in attr_checks:
                value = attributes.get(key)
                if value is None or not (
                    expected in value if substring_op else expected == value
                ):
                    break
            else:
                step_mask |= bit
        is_self_closing = tag.endswith("/>") and not (
            attr_matches and attr_matches[-1][3].endswith("/")
        )
        return (
            _EMPTY if is_self_closing or name in _VOID_TAGS else _START,
            name,
            step_mask,
            attributes,
        )

    def _scan(self, markup: str) -> ParsedPage:
        if self._described_chars > _MAX_CACHED_CHARS:
            self._describe.cache_clear()
            self._candidate_steps.cache_clear()
            self._described_chars = 0
        tokens = _MARKUP.split(markup)
        tags = list(map(self._describe, tokens[1::2]))
        matches = defaultdict(list)
        ends = {}
        active_mask = self._first_steps
        open_elements = []
        open_counts = defaultdict(int)
        for position, (kind, name, step_mask, _) in enumerate(tags):
            if kind == _END:
                # An end tag also closes any unclosed descendants. Unmatched end tags are ignored.
                closed_tag = None
                while closed_tag != name and open_counts[name]:
                    closed_tag, start, active_mask = open_elements.pop()
                    open_counts[closed_tag] -= 1
                    ends[start] = position
                continue
            matched_mask = step_mask & active_mask
            if matched_mask:
                for selector in self._completed(matched_mask):
                    matches[selector].append(position)
            if kind == _START:
                open_elements.append((name, position, active_mask))
                open_counts[name] += 1
                active_mask |= matched_mask << 1
            else:
                ends[position] = position
        return ParsedPage(tokens[2::2], tags, matches, ends)
