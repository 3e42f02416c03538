"""Numeric parsing and mean aggregates that are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, regexp_extract_all

from landfall.functions.columns import ColumnOrName

# Stores a `plain_number` value to 20 decimal places, with headroom for exact multiplication by a small factor.
EXACT_DECIMAL_TYPE = "decimal(35,20)"
_PLAIN_NUMBER = (
    r"\A\p{IsWhite_Space}*+([+-]?[0-9]{1,15}(?:\.[0-9]++)?)\p{IsWhite_Space}*+\z"
)


def _first_match(text: ColumnOrName, pattern: str) -> Column:
    # Return null rather than '' when nothing matches: a failed cast costs an exception per row.
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def plain_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a number with an optional sign, up to 15 digits and an optional fraction, returning null if invalid.

    Thousands separators, exponents and units are rejected: '1,204.50' -> null.
    """
    return _first_match(text, _PLAIN_NUMBER).try_cast(data_type)


def first_number(text: ColumnOrName) -> Column:
    """Extract the first number, ignoring any sign: '7155.5 sq. km' -> 7155.5."""
    return _first_match(text, r"([0-9]+(?:\.[0-9]+)?)").cast("double")


def format_price(text: ColumnOrName) -> Column:
    """Format a numeric string to two decimal places, rounding half away from zero. Returns null if invalid."""
    return plain_number(text, "decimal(18,2)").cast("string")


def _rounded_division_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers and rounds half away from zero, using only integer arithmetic."""
    rounding_offset = f"IF({numerator} < 0, -1, 1) * {denominator}"
    return f"(2 * {numerator} + {rounding_offset}) DIV IF({denominator} = 0, NULL, 2 * {denominator})"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def truncated_mean(expr: str) -> Column:
    """Average an integer SQL expression, truncating towards zero."""
    return F.expr(f"CAST(sum({expr}) DIV greatest(count({expr}), 1) AS INT)")


def rounded_mean(expr: str, unit: int = 1) -> Column:
    """Average an integer SQL expression, divide by `unit` and round half away from zero to an integer."""
    return F.expr(
        f"CAST({_rounded_division_sql(f'sum({expr})', f'count({expr}) * {unit}')} AS INT)"
    )


def decimal_mean(expr: str, scale: int) -> Column:
    """Average a double SQL expression to `scale` decimal places, rounding half away from zero.

    A floating-point sum can fall on either side of a tie such as 1.005, depending on row order. To avoid this, each
    value's printed decimal representation, to 20 places, is summed exactly. Values with few digits are summed as
    scaled longs, which is several times faster than using decimals. A group falls back to a floating-point mean only
    if it has a value of 1e15 or more, where doubles have no decimal places to round, or if its sum exceeds 1e18.
    """
    sum_scale = max(scale + 1, 3)
    scaled = f"rint(({expr}) * 1e{sum_scale})"
    is_compact = f"abs({scaled}) < 1e8 AND {scaled} / 1e{sum_scale} = ({expr})"
    non_compact_filter = f"FILTER (WHERE NOT ({is_compact}))"
    # Scale by a power of two so the approximate sum cannot overflow, even for the largest doubles.
    aggregates = f"""struct(
        count({expr}) AS count,
        nvl(sum(CAST({scaled} AS BIGINT)) FILTER (WHERE {is_compact}), 0) AS short,
        try_sum(TRY_CAST({expr} AS DECIMAL(38, 20))) {non_compact_filter} AS long,
        sum(({expr}) / {2**64}D) {non_compact_filter} AS rough,
        max(abs({expr})) {non_compact_filter} AS largest)"""

    # With at least one guard digit, truncating the sum towards zero cannot move the mean across a rounding tie.
    floored = f"(sums.short + CAST(coalesce(floor(sums.long, {sum_scale}), 0) * {10**sum_scale} AS DECIMAL(28, 0)))"
    total = f"{floored} + IF({floored} < 0 AND sums.long > floor(sums.long, {sum_scale}), 1, 0)"
    divisor = f"CAST(sums.count AS DECIMAL(20, 0)) * {10 ** (sum_scale - scale)}"
    exact_mean = _let(
        "total", total, f"({_rounded_division_sql('total', divisor)}) / 1e{scale}"
    )
    approx_mean = f"round(sums.short / 1e{sum_scale} / sums.count + sums.rough / sums.count * {2**64}D, {scale})"
    overflows = "sums.largest >= 1e15 OR sums.largest IS NOT NULL AND sums.long IS NULL"
    return F.expr(
        _let("sums", aggregates, f"IF({overflows}, {approx_mean}, {exact_mean})")
    )
