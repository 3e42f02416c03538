"""String cleaning, ASCII folding and splitting."""

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from landfall.functions.columns import ColumnOrName, as_column

# The characters with Unicode's White_Space property. Spark's built-in `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}"
_PARENTHESISED = r"\([^)]*+\)"
# No character beyond the first two Unicode planes decomposes into ASCII.
_FOLDABLE_CODE_POINTS = range(0x80, 0x20000)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-whitespace character. Returns null for null input."""
    return as_column(text).rlike(f"[^{_SPACE}]")


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the string, returning null if it is blank."""
    return when(has_text(text), trimmed(text))


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    text = as_column(text)
    return when(text != "", text).otherwise(default)


@cache
def _ascii_folds() -> dict[str, str]:
    """Map non-ASCII characters to the ASCII part of their NFKD form, omitting those that have none."""
    characters = filter(unicodedata.decomposition, map(chr, _FOLDABLE_CODE_POINTS))
    pairs = (
        (char, unicodedata.normalize("NFKD", char).encode("ascii", "ignore"))
        for char in characters
    )
    return {char: ascii_bytes.decode() for char, ascii_bytes in pairs if ascii_bytes}


def _string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal that is sent to the JVM in one call instead of one per element."""
    return split(lit("\n".join(values)), "\n")


def ascii_fold(text: ColumnOrName) -> Column:
    """Apply NFKD and drop non-ASCII characters: 'Málaga' -> 'Malaga', 'Straße' -> 'Strae'.

    Spark has no built-in Unicode normalization, but ASCII folding handles each character independently,
    so a lookup table avoids the need for a Python UDF.
    """
    lookup_map = map_from_arrays(
        _string_array_literal(_ascii_folds()),
        _string_array_literal(_ascii_folds().values()),
    )
    parts = regexp_extract_all(text, lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    folded = transform(
        parts,
        lambda part: when(F.ascii(part) < 128, part).otherwise(
            try_element_at(lookup_map, part)
        ),
    )
    return array_join(folded, "")


def strip_parenthesised(text: ColumnOrName) -> Column:
    """Remove each '(...)' group, up to its first closing parenthesis, and trim the result."""
    return trimmed(regexp_replace(text, _PARENTHESISED, ""))


def slug(label: ColumnOrName) -> Column:
    """Slugify a label: 'Pantry: Figs (small), Dried' -> 'pantry_figs_dried'."""
    stripped = regexp_replace(lower(label), _PARENTHESISED, "")
    underscored = regexp_replace(
        stripped, f"{_SPACE}*+[,:/-]{_SPACE}*+|{_SPACE}++", "_"
    )
    return regexp_replace(underscored, r"\A_|_\z", "")


def list_tokens(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string into trimmed, non-empty tokens, preserving order. Returns null for null input."""
    return array_remove(transform(split(text, rf"\Q{separator}\E"), trimmed), "")


def file_stem(path: ColumnOrName) -> Column:
    """Extract the file name from a path, without the .csv extension."""
    return regexp_replace(substring_index(path, "/", -1), r"\.csv\z", "")


def split_place(label: ColumnOrName) -> tuple[Column, Column]:
    """Extract the city and country from a 'city, country' or 'city, region, country' label."""
    parts = split(label, ",")
    country = coalesce(get(parts, 2), get(parts, 1))
    return strip_parenthesised(get(parts, 0)), strip_parenthesised(country)


def split_item_label(label: ColumnOrName) -> tuple[Column, Column]:
    """Split an item label into its category and subcategories.

    'Pantry: Figs (small, local), Dried' -> 'Pantry' and ['Figs', 'small, local', 'Dried'].
    """
    parts = split(label, ":")
    subcategory_pattern = f"{_PARENTHESISED}|(?:(?!{_PARENTHESISED})[^,])++"
    subcategories = regexp_extract_all(
        coalesce(get(parts, 1), lit("")), lit(subcategory_pattern), 0
    )
    cleaned = transform(
        subcategories, lambda subcategory: trimmed(translate(subcategory, "()", ""))
    )
    return trimmed(get(parts, 0)), array_remove(cleaned, "")


def parse_flag(text: ColumnOrName) -> Column:
    """Parse true/yes/1 or false/no/0 (case-insensitive) as a boolean, returning null for other values."""
    value = trimmed(text)
    is_true, is_false = (
        value.rlike(rf"(?i)\A(?:{pattern})\z")
        for pattern in ("true|yes|1", "false|no|0")
    )
    return when(is_true, True).when(is_false, False)
