"""SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries favour readability over speed: they compare all pairs where the jobs use spatial grids and join keys.
"""

import unicodedata

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
# DuckDB strips accents but has no NFKD, so the Latin symbols and ligatures that need it are mapped explicitly.
_NFKD_TO_ASCII = {
    codepoint: unicodedata.normalize("NFKD", chr(codepoint))
    .encode("ascii", "ignore")
    .decode()
    for codepoint in (*range(0xA0, 0x180), *range(0xFB00, 0xFB07))
    if unicodedata.decomposition(chr(codepoint)).startswith("<")
}


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def folded(text: str) -> str:
    for codepoint, replacement in _NFKD_TO_ASCII.items():
        text = f"replace({text}, chr({codepoint}), '{replacement}')"
    return rf"regexp_replace(strip_accents({text}), '[^\x00-\x7F]', '', 'g')"


def plain_number(text: str, data_type: str = "DOUBLE") -> str:
    pattern = rf"^{_WHITESPACE_PATTERN}*([+-]?[0-9]{{1,15}}(\.[0-9]+)?){_WHITESPACE_PATTERN}*$"
    return f"CAST(nullif(regexp_extract({text}, '{pattern}', 1), '') AS {data_type})"


def file_stem(path: str) -> str:
    return rf"regexp_replace({path}, '^.*/|\.csv$', '', 'g')"


def extract_coordinate(text: str, position: int) -> str:
    """Build SQL that extracts the latitude (position 1) or longitude (position 2) from a '(lat;lon)' string."""
    return plain_number(f"string_split(translate({text}, '()', ''), ';')[{position}]")


def has_valid_coordinates(table_alias: str) -> str:
    return f"abs({table_alias}.latitude) <= 90 AND abs({table_alias}.longitude) <= 180"


def distance_km(left: str, right: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + abs(cos(radians({left}.latitude)) * cos(radians({right}.latitude)))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def within(left: str, right: str, km: float) -> str:
    return f"{has_valid_coordinates(left)} AND {has_valid_coordinates(right)} AND {distance_km(left, right)} < {km}"


def qualify_latest(keys: str, *order_by: str) -> str:
    """Build a QUALIFY clause that keeps the latest row per key, ranked by `order_by` descending."""
    order_clause = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return (
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_clause}) = 1"
    )


def rounded_mean(value: str, scale: int, unit: int = 1) -> str:
    """Build SQL for the exact mean divided by `unit`, rounded half away from zero to `scale` decimal places."""
    total = f"sum(CAST(CAST({value} AS DECIMAL(27, 9)) * 1000000000 AS HUGEINT))"
    divisor = f"(CAST(count({value}) AS HUGEINT) * {unit * 10 ** (9 - scale)})"
    quotient = (
        f"sign({total}) * ((2 * abs({total}) + {divisor}) // nullif(2 * {divisor}, 0))"
    )
    return (
        f"CAST({quotient} AS DOUBLE) / {10**scale}"
        if scale
        else f"CAST({quotient} AS INT)"
    )


def truncated_mean(value: str) -> str:
    return f"CAST(trunc(avg({value})) AS INT)"


def bucketize(value: str, bounds: str, labels: str) -> str:
    """Build SQL that maps a value to its bucket label, given comma-separated bounds and labels."""
    return f"""CASE WHEN {value} IS NOT NULL THEN string_split('{labels}', ', ')[
        1 + len(list_filter([{bounds}], lambda bound: bound <= {value}))] END"""
