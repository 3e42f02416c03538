"""Join-based upsert, merge and diff operations for keyed tables. The caller is responsible for writing the result."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from landfall.functions.columns import quoted, join_quoted_names
from landfall.operators.joins import enrich

ACTION = "merge_action"


def find_stale_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is missing from the source."""
    return target.join(source, list(keys), "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching target rows in full and insert new ones; nothing is deleted."""
    return source.unionByName(find_stale_rows(target, source, keys))


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    scope: Sequence[str] = (),
    writable: str | None = None,
    on_insert: Mapping[str, Column] | None = None,
    ignore: Sequence[str] = (),
    list_deleted: bool = True,
) -> DataFrame:
    """Delete keys missing from the source, insert new keys and merge matching rows in a single join.

    The `ACTION` column labels each row as insert, update, unchanged or delete. With `list_deleted`, deleted
    rows are returned with their target values. Columns in `ignore` are excluded from change detection.

    Source values, including nulls, overwrite target values. Target-only fields are preserved at any level
    of struct nesting, and `on_insert` supplies their initial values. With `scope`, only groups present in
    the source are affected; a key must not move between groups. A source row whose boolean `writable`
    column is false is not written, but still prevents deletion of its target row. Null or duplicate
    source keys fail the job.
    """
    fields = [name for name in source.columns if name != writable]
    key_json_sql = f"to_json(struct({join_quoted_names(keys)}))"
    write_flag_sql = f"""CASE
        WHEN {" OR ".join(f"{quoted(name)} IS NULL" for name in keys)} THEN raise_error('the feed has a null key')
        WHEN row_number() OVER (PARTITION BY {join_quoted_names(keys)} ORDER BY {quoted(keys[0])}) > 1
            THEN raise_error(concat('the feed repeats the key ', {key_json_sql}))
        ELSE {quoted(writable) if writable else "true"} IS TRUE END AS _write"""
    incoming = source.selectExpr(
        *map(quoted, keys),
        f"struct({join_quoted_names(fields)}) AS _new",
        write_flag_sql,
    )
    existing = target.selectExpr(
        *map(quoted, dict.fromkeys([*keys, *scope])), "struct(*) AS _old"
    )
    in_scope = {"_in_scope": lit(True)}
    if scope:
        existing = enrich(
            existing, source.select(*scope).distinct().withColumns(in_scope), scope
        )
    else:
        existing = existing.withColumns(in_scope)
    joined = incoming.join(
        existing, list(keys), "full" if scope or list_deleted else "left"
    )
    joined = joined.filter(
        f"_write OR _old IS NOT NULL AND ({list_deleted} OR _write IS NOT NULL OR _in_scope IS NULL)"
    )

    old_type, new_type = (joined.schema[side].dataType for side in ("_old", "_new"))
    merged = joined.selectExpr(
        *_merged_fields_sql("_old", old_type, "_new", new_type),
        "_old",
        "_write",
        "_in_scope",
    )
    unchanged_sql = " AND ".join(
        _is_unchanged_sql(merged.schema[name], old_type)
        for name in fields
        if name not in ignore
    )
    action_sql = f"""CASE WHEN _old IS NULL THEN 'insert' WHEN _write IS NULL AND _in_scope THEN 'delete'
                      WHEN _write AND NOT ({unchanged_sql or "true"}) THEN 'update' ELSE 'unchanged' END"""
    insert_defaults = {
        name: when(col("_old").isNull(), value).otherwise(
            col(name) if name in merged.columns else None
        )
        for name, value in (on_insert or {}).items()
    }
    return merged.withColumns({**insert_defaults, ACTION: expr(action_sql)}).drop(
        "_old", "_write", "_in_scope"
    )


def sync(
    target: DataFrame, source: DataFrame, keys: Sequence[str], **options: Any
) -> DataFrame:
    """Return the result of `merge` without deleted rows or the action column."""
    return merge(
        target, source, keys, ignore=source.columns, list_deleted=False, **options
    ).drop(ACTION)


def _is_unchanged_sql(field: StructField, target_schema: StructType) -> str:
    """Build a SQL predicate testing whether a merged field equals its `_old` value. False if the type changed."""
    name = quoted(field.name)
    if field.name not in target_schema.names:
        return f"{name} IS NULL"
    if (
        target_schema[field.name].dataType.simpleString()
        != field.dataType.simpleString()
    ):
        return "false"
    return f"{_comparable_sql(name, field.dataType)} <=> {_comparable_sql(f'_old.{name}', field.dataType)}"


def _merged_fields_sql(
    old: str, old_type: StructType, new: str, new_type: StructType
) -> list[str]:
    """Build a SQL expression for each field of a merged struct: source fields first, then target-only fields."""
    fields = []
    for name in dict.fromkeys([*new_type.names, *old_type.names]):
        old_value = f"{old}.{quoted(name)}" if name in old_type.names else "NULL"
        new_value = f"{new}.{quoted(name)}" if name in new_type.names else old_value
        types = [
            schema[name].dataType
            for schema in (old_type, new_type)
            if name in schema.names
        ]
        types_differ = len({data_type.simpleString() for data_type in types}) == 2
        if types_differ and all(
            isinstance(data_type, StructType) for data_type in types
        ):
            value = f"struct({', '.join(_merged_fields_sql(old_value, types[0], new_value, types[1]))})"
        else:
            value = f"IF(_write, {new_value}, {old_value})"
        fields.append(f"{value} AS {quoted(name)}")
    return fields


def _comparable_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that recursively replaces maps with their sorted entries, since Spark cannot compare maps."""
    item = f"item_{depth}"
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        entry = f"struct({item}.key, {_comparable_sql(f'{item}.value', data_type.valueType, depth + 1)})"
        return f"sort_array(transform(map_entries({value}), {item} -> {entry}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {item} -> {_comparable_sql(item, data_type.elementType, depth + 1)})"
    fields = (
        _comparable_sql(f"{value}.{quoted(field.name)}", field.dataType, depth)
        for field in data_type
    )
    return f"struct({value} IS NULL, {', '.join(fields)})"


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Compare two snapshots and return the `action` for each key: insert, delete, update or unchanged."""
    compared_fields = [field for field in after.schema if field.name not in ignore]
    values_sql = ", ".join(
        _comparable_sql(quoted(field.name), field.dataType) for field in compared_fields
    )
    old = before.selectExpr(*map(quoted, keys), f"struct({values_sql}) AS _old")
    new = after.selectExpr(*map(quoted, keys), f"struct({values_sql}) AS _new")
    return old.join(new, list(keys), "full").selectExpr(
        *map(quoted, keys),
        """CASE WHEN _old IS NULL THEN 'insert'
                WHEN _new IS NULL THEN 'delete'
                WHEN _old = _new THEN 'unchanged'
                ELSE 'update' END AS action""",
    )
