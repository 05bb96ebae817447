"""Numeric parsing and missing-value handling.

Spark sorts NaN above every number and propagates it through sums, so anything other than a
finite number is converted to null here and downstream code only has to handle null.

Strings are validated with a regex before casting. This is both stricter and faster, since each
failed cast incurs the cost of an exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, nanvl, regexp_replace, when

# A plain decimal with optional sign, exponent and surrounding ASCII whitespace. Spark's cast is
# more permissive: it also accepts "25d", "3f" and "Infinity".
DECIMAL = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"

# Sentinel rating and review count for shops that display neither.
NOT_SHOWN = -1

# Tolerance for price equality, since stored prices may carry single-precision rounding error.
PRICE_TOLERANCE = 1e-4


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and yields NaN otherwise. Unlike a conditional, it
    # evaluates the argument only once, which matters when it is a chain of parsing expressions.
    return nanvl(number % float("inf"), lit(None))


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, returning null for any other input."""
    decimal_or_nan = regexp_replace(text, rf"(?s)\A(?!{DECIMAL}\z).*", "NaN")
    return finite_or_null(decimal_or_nan.try_cast("double"))


def truncate(number: Column) -> Column:
    """Truncate a double toward zero to a long, returning null if non-finite or out of range."""
    return when(F.abs(number) < 2.0**63, number.try_cast("long"))


def to_count(text: Column) -> Column:
    """Parse a finite ASCII decimal as a long, truncating toward zero.

    Returns null on invalid input or overflow. Integers beyond double precision are parsed exactly.
    """
    exact = when(length(text) > 15, text.try_cast("long"))
    count = coalesce(exact, truncate(text.try_cast("double")))
    return when(text.rlike(rf"\A{DECIMAL}\z"), count)


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, returning null for invalid input."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))
