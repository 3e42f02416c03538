"""Aggregate child rows into the array and map columns of a parent document."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from landfall.functions.columns import quoted, join_quoted_names
from landfall.operators.ranking import get_latest_records


def nest_entries(
    df: DataFrame,
    parent_keys: Sequence[str],
    entry_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Group by `parent_keys` and collect `entry_cols` into `output_col`, a struct array sorted by its first field.

    Entries are deduplicated on that field, keeping the row with the greatest `order_by` (pass an empty
    `order_by` if it is already unique). The array length is therefore the number of distinct entry keys,
    such as the months of a year, regardless of the parent's row count. Null entry keys are skipped.
    """
    entry_key = entry_cols[0]
    deduplicated = (
        get_latest_records(df, [*parent_keys, entry_key], order_by) if order_by else df
    )
    entries_sql = f"collect_list(struct({join_quoted_names(entry_cols)})) FILTER (WHERE {quoted(entry_key)} IS NOT NULL)"
    return deduplicated.groupBy(*parent_keys).agg(
        expr(f"sort_array({entries_sql}) AS {quoted(output_col)}")
    )


def entries_to_maps(df: DataFrame, *columns: str) -> DataFrame:
    """Convert struct arrays to maps keyed by their first field, for stores that access values by key.

    For two-field structs, the map value is the second field; otherwise it is a struct of the remaining fields.
    """
    map_cols = {}
    for column in columns:
        key, *value_fields = (
            f"entry.{quoted(field)}"
            for field in df.schema[column].dataType.elementType.names
        )
        value = (
            value_fields[0]
            if len(value_fields) == 1
            else f"struct({', '.join(value_fields)})"
        )
        map_cols[column] = expr(
            f"map_from_entries(transform({quoted(column)}, entry -> struct({key}, {value})))"
        )
    return df.withColumns(map_cols)


def maps_to_entries(
    df: DataFrame, key_names: Mapping[str, str], value_name: str = "value"
) -> DataFrame:
    """Convert maps to sorted struct arrays, reversing `entries_to_maps`.

    `key_names` gives the key field name for each map column.
    """
    array_cols = {}
    for column, key_name in key_names.items():
        value_type = df.schema[column].dataType.valueType
        value_fields = [f"entry.value AS {quoted(value_name)}"]
        if isinstance(value_type, StructType):
            value_fields = [
                f"entry.value.{quoted(field)}" for field in value_type.names
            ]
        entry_sql = (
            f"struct(entry.key AS {quoted(key_name)}, {', '.join(value_fields)})"
        )
        array_cols[column] = expr(
            f"sort_array(transform(map_entries({quoted(column)}), entry -> {entry_sql}))"
        )
    return df.withColumns(array_cols)
