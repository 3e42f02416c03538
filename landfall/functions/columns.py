"""Helpers for referencing, quoting and recoding columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def join_quoted_names(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the column's value in `mapping`, returning null if there is no exact match."""
    if not mapping:
        return lit(None)
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(lookup_map, as_column(column))


def apply_aliases(column: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `aliases`, leaving other values unchanged."""
    return coalesce(recode(column, aliases), column)


def any_equals(columns: Iterable[ColumnOrName], value: object) -> Column:
    """Check whether any of the columns equals `value`. Never returns null."""
    return reduce(or_, (as_column(column).eqNullSafe(value) for column in columns))
