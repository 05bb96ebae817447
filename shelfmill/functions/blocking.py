"""Detect the anti-bot pages that shops serve to crawlers instead of listings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, exists, lower, when

# Substrings that identify captcha pages (case-sensitive).
CAPTCHA_MARKERS = (
    "Type the characters you see in this image",
    "enter the characters as they are shown in the image",
    "/captcha/",
)
# Substrings that identify traffic checks (case-insensitive).
TRAFFIC_CHECK_MARKERS = ("detected unusual traffic", "please verify you are a human")
# URL substring that identifies a redirect to a challenge page.
CHALLENGE_PATH = "/challenge?"


def _contains_any(text: Column, markers: tuple[str, ...]) -> Column:
    return reduce(or_, [text.contains(marker) for marker in markers])


def block_reason(html: Column, url: Column) -> Column:
    """Return the first matching reason (``captcha``, ``traffic_check``, ``challenge``) or null."""
    # Binding the page to a lambda argument lowercases it once rather than once per marker.
    is_traffic_check = exists(
        array(lower(html)), lambda text: _contains_any(text, TRAFFIC_CHECK_MARKERS)
    )
    return (
        when(_contains_any(html, CAPTCHA_MARKERS), "captcha")
        .when(is_traffic_check, "traffic_check")
        .when(url.contains(CHALLENGE_PATH), "challenge")
    )
