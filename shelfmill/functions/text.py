"""Column expressions for trimming, matching and comparing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    split,
    substring_index,
    trim,
)

# Matches from the first to the last non-whitespace character (Unicode-aware).
_TRIMMED_TEXT_PATTERN = r"(?sU)\S(?:.*\S)?"


def trim_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def trim_to_null(text: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return regexp_substr(text, lit(_TRIMMED_TEXT_PATTERN))


def remove_commas(text: Column) -> Column:
    """Remove commas (thousands separators)."""
    return replace(text, lit(","), lit(""))


def title_key(title: Column) -> Column:
    """Normalise a title for comparison: lowercase, collapse whitespace and trim."""
    # The pattern skips single spaces, so most titles need no replacement.
    return trim(regexp_replace(lower(title), r"\s{2,}|[\t-\r]", " "))


def title_words(title: Column) -> Column:
    """Split a title into distinct lowercase alphanumeric tokens."""
    return array_distinct(array_remove(split(lower(title), r"\P{LD}+"), ""))


def normalize_url(url: Column) -> Column:
    """Lowercase and trim a URL, and remove its fragment and tracking parameters."""
    without_fragment = substring_index(lower(trim_space(url)), "#", 1)
    without_tracking = regexp_replace(
        without_fragment, "(?<=[?&])(?:from|ref|utm_[a-z]+)=[^&]*&?", ""
    )
    return rtrim(without_tracking, lit("?&"))
