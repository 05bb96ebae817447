"""Validate user-supplied filters and convert them to predicates that support pushdown."""

import math
import operator
import re
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from itertools import batched

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    lit,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType

from shelfmill.functions.numbers import DECIMAL, PRICE_TOLERANCE
from shelfmill.operators.grouping import top_n_per_group, union_all
from shelfmill.schemas import LONG, TEXT, build_schema
from shelfmill.sources.inputs import create_literal_df
from shelfmill.sources.workspace import checkpoint

_ORDERINGS = {">": operator.gt, "<": operator.lt, ">=": operator.ge, "<=": operator.le}
_SEARCHES = ("contains", "not contains")
OPERATORS = ("==", "!=", *_ORDERINGS, *_SEARCHES)

# Maximum requests per table scan; more would make the generated code too large to compile well.
_REQUESTS_PER_SCAN = 64
# Maximum requests per query plan; larger inputs are processed in batches of this size.
_REQUESTS_PER_PLAN = 1024


class InvalidFilter(ValueError):
    """Raised when a filter fails validation. ``status`` is a stable, machine-readable code."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def condition(rows: DataFrame, column: str, op: str, operand: str) -> Column:
    """Build the predicate ``column op operand`` for ``rows``, or raise :class:`InvalidFilter`.

    Numeric equality uses the price tolerance, and non-finite numbers never match. For strings,
    ``contains`` is a case-insensitive regex search; ``!=`` and ``not contains`` are the
    complements of ``==`` and ``contains``, so they match nulls.
    """
    if column not in rows.columns:
        raise InvalidFilter("unknown_column", f"There is no column {column!r}")
    if op not in OPERATORS:
        raise InvalidFilter(
            "unknown_operator", f"{op!r} is none of {', '.join(OPERATORS)}"
        )
    dtype = rows.schema[column].dataType
    if isinstance(dtype, IntegralType) and op not in _SEARCHES:
        return _integer_condition(col(column), op, operand)
    if isinstance(dtype, NumericType) and op not in _SEARCHES:
        return _number_condition(col(column), op, _parse_number(operand))
    if isinstance(dtype, StringType) and op in _SEARCHES:
        is_match = col(column).rlike(_validate_pattern(rows, operand))
        return is_match if op == "contains" else col(column).isNull() | ~is_match
    if isinstance(dtype, StringType) and op not in _ORDERINGS:
        return (
            col(column) == operand if op == "==" else ~col(column).eqNullSafe(operand)
        )
    raise InvalidFilter(
        "wrong_type", f"{op!r} doesn't apply to {column} ({dtype.simpleString()})"
    )


def _parse_number(operand: str) -> float:
    if not re.fullmatch(DECIMAL, operand, re.ASCII) or not math.isfinite(
        float(operand)
    ):
        raise InvalidFilter("bad_value", f"{operand!r} is not a number")
    return float(operand)


def _is_finite(value: Column) -> Column:
    """Check finiteness with a range predicate for Parquet pushdown. NaN sorts above infinity."""
    return (value > -math.inf) & (value < math.inf)


def _number_condition(value: Column, op: str, operand: float) -> Column:
    if op == "==":
        # The slightly wider range doesn't change the result but lets the scan skip row groups.
        in_range = value.between(
            operand - 2 * PRICE_TOLERANCE, operand + 2 * PRICE_TOLERANCE
        )
        return in_range & (F.abs(value - operand) < PRICE_TOLERANCE)
    if op == "!=":
        return _is_finite(value) & (F.abs(value - operand) > PRICE_TOLERANCE)
    return _is_finite(value) & _ORDERINGS[op](value, operand)


def _integer_condition(value: Column, op: str, operand: str) -> Column:
    """Build a numeric predicate as an integer range, since doubles lose precision on large ids."""
    exact = Decimal(operand.strip()) if _parse_number(operand) else Decimal(0)
    lower, upper = -(2**63), 2**63 - 1
    if op in (">", ">="):
        lower = max(lower, math.floor(exact) + 1 if op == ">" else math.ceil(exact))
    elif op in ("<", "<="):
        upper = min(upper, math.ceil(exact) - 1 if op == "<" else math.floor(exact))
    else:
        nearest = round(exact)
        distance = float(abs(nearest - exact))
        is_close = (
            distance < PRICE_TOLERANCE if op == "==" else distance <= PRICE_TOLERANCE
        )
        lower = max(lower, nearest)
        upper = min(upper, nearest if is_close else nearest - 1)
    in_range = value.between(lower, upper) if lower <= upper else value.between(1, 0)
    return ~in_range if op == "!=" else in_range


def _validate_pattern(rows: DataFrame, pattern: str) -> str:
    """Return the pattern with Unicode case-insensitive flags, validated by the JVM regex engine."""
    java_pattern = f"(?iud){pattern}"
    try:
        rows.sparkSession._jvm.java.util.regex.Pattern.compile(java_pattern)
    except IllegalArgumentException as error:
        raise InvalidFilter(
            "bad_value", f"{pattern!r} is not a valid pattern"
        ) from error
    return java_pattern


def where(rows: DataFrame, *filters: tuple[str, str, str]) -> DataFrame:
    """Return the rows matching every (column, operator, operand) filter; see :func:`condition`."""
    return reduce(lambda df, spec: df.where(condition(rows, *spec)), filters, rows)


def filter_by_values(rows: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Filter rows by exact column values, such as those from a form with optional fields.

    Entries with an empty value or an unknown column are ignored.
    """
    for column, value in criteria.items():
        if column in rows.columns and value not in (None, ""):
            rows = rows.where(col(column) == value)
    return rows


def filter_by_price_range(
    rows: DataFrame, lowest: float | None = None, highest: float | None = None
) -> DataFrame:
    """Return the rows with a finite price within the inclusive bounds.

    Both bounds are optional. If neither is given, no filter is applied.
    """
    for op, bound in ((">=", lowest), ("<=", highest)):
        if bound is not None:
            rows = rows.where(_number_condition(col("price"), op, float(bound)))
    return rows


def evaluate_filter_requests(
    requests: DataFrame, clean: DataFrame, raw: DataFrame, shown: int = 20
) -> DataFrame:
    """Return one row per filter request with its status and, if ok, match count and lowest ids.

    Requests share table scans, so each additional request adds little cost.
    """
    request_specs = requests.select(
        "request_no", "use_clean", "field_name", "op", "operand"
    )
    batches = batched(request_specs.toLocalIterator(), _REQUESTS_PER_PLAN)
    results = _evaluate_request_batch(next(batches, ()), clean, raw, shown)
    return union_all(
        results,
        *[checkpoint(_evaluate_request_batch(b, clean, raw, shown)) for b in batches],
    )


def _evaluate_request_batch(
    requests: Sequence[Row], clean: DataFrame, raw: DataFrame, shown: int
) -> DataFrame:
    tables = {True: clean, False: raw}
    predicates_by_table: dict[bool, list[tuple[int, Column]]] = {True: [], False: []}
    statuses = []
    for request_no, use_clean, *spec in requests:
        try:
            predicates_by_table[use_clean].append(
                (request_no, condition(tables[use_clean], *spec))
            )
            statuses.append((request_no, "ok"))
        except InvalidFilter as error:
            statuses.append((request_no, error.status))

    match_dfs = [
        _count_matches(
            tables[use_clean], predicates[start : start + _REQUESTS_PER_SCAN], shown
        )
        for use_clean, predicates in predicates_by_table.items()
        for start in range(0, len(predicates), _REQUESTS_PER_SCAN)
    ]
    # Seed each valid request with a zero count so that requests without matches still get a result.
    is_ok = col("status") == "ok"
    status_df = create_literal_df(
        clean.sparkSession, build_schema(request_no=LONG, status=TEXT), statuses
    )
    zero_counts = status_df.withColumns(
        {"matches": when(is_ok, 0).cast("long"), "id": lit(None).cast("long")}
    )
    results = (
        union_all(zero_counts, *match_dfs)
        .groupBy("request_no")
        .agg(
            F.max("status").alias("status"),
            F.sum("matches").alias("matches"),
            array_sort(collect_list("id")).alias("first_ids"),
        )
    )
    return results.withColumn("first_ids", when(is_ok, col("first_ids")))


def _count_matches(
    rows: DataFrame, predicates: list[tuple[int, Column]], shown: int
) -> DataFrame:
    """Return one ``matches`` count row and up to ``shown`` matching ``id`` rows per request."""
    request_nos = array(
        *[when(pred, lit(request_no).cast("long")) for request_no, pred in predicates]
    )
    # Regex matching is expensive, so checkpoint the matches for both the counts and the ids.
    matches = checkpoint(
        rows.select(explode(request_nos).alias("request_no"), "id").dropna()
    )
    totals = matches.groupBy("request_no").agg(count("*").alias("matches"))
    return union_all(totals, top_n_per_group(matches, ["request_no"], ["id"], shown))
