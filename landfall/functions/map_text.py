"""Maps that were stored in CSV cells as Python dictionary text, such as {'2021': 3.1, '2022': None}."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    map_entries,
    regexp_replace,
    replace,
    sort_array,
    when,
)

from landfall.functions.columns import ColumnOrName, as_column

_STRING = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_YEAR = r"""(?:'\d{4}'|"\d{4}")"""
_NUMBER_OR_NONE = r"(?:-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?|None)"
_LENIENT_JSON_OPTIONS = {
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def _null_unless_valid_map(
    text: ColumnOrName, key_pattern: str, value_pattern: str
) -> Column:
    """Null out text that is not exactly one map matching the patterns. The JSON parser alone is too permissive."""
    text = as_column(text)
    entry_pattern = rf"{key_pattern}\s*+:\s*+{value_pattern}\s*+"
    return when(
        text.rlike(
            rf"\A\s*+\{{\s*+(?:{entry_pattern}(?:,\s*+{entry_pattern})*+)?\}}\s*+\z"
        ),
        text,
    )


def parse_year_map(text: ColumnOrName) -> Column:
    """Parse a map of four-digit years to numbers, returning null if invalid. None values become null."""
    json_text = replace(
        _null_unless_valid_map(text, _YEAR, _NUMBER_OR_NONE), lit("None"), lit("null")
    )
    return from_json(json_text, "map<string,double>")


def parse_text_map(text: ColumnOrName) -> Column:
    """Parse a map of single- or double-quoted strings, returning null if invalid. Preserves entry order."""
    # Convert Python escapes (\xa0) to JSON escapes (\u00a0).
    json_text = regexp_replace(
        _null_unless_valid_map(text, _STRING, _STRING),
        r"(?<!\\)((?:\\\\)*+\\)x",
        "$1u00",
    )
    return from_json(json_text, "map<string,string>", _LENIENT_JSON_OPTIONS)


def sorted_entries(
    map_col: ColumnOrName, key_field: str = "code", value_field: str = "name"
) -> Column:
    """Convert a string map to an array of (key, value) structs sorted by key."""
    return sort_array(map_entries(map_col)).cast(
        f"array<struct<{key_field}:string,{value_field}:string>>"
    )
