"""Reshape DataFrames by flattening, unwrapping, unioning and pivoting."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, expr, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from landfall.functions.columns import quoted, sql_text


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column while blocking predicate pushdown, for expensive values used in later filters or joins.

    Catalyst inlines a projected expression into every filter that it pushes down, but it cannot push a
    filter through the generator that produces the column.
    """
    return df.withColumn(name, explode(array(value)))


def union_by_name(dfs: Iterable[DataFrame], *, ragged: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `ragged` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=ragged), dfs)


def columns_matching(df: DataFrame, *substrings: str) -> list[str]:
    return [
        name
        for name in df.columns
        if any(substring in name for substring in substrings)
    ]


def namespace_ids(
    df: DataFrame, source_id: str, target_id: str, partner: str, prefix: str
) -> DataFrame:
    """Add a `partner` column and prefix the ids to prevent collisions between partners."""
    return df.withColumns(
        {target_id: concat(lit(prefix), source_id), "partner": lit(partner)}
    )


def field_or_null(df: DataFrame, path: str, data_type: str = "string") -> Column:
    """Return the field at a dotted path, or a typed null if it is missing from the schema."""
    current_type: DataType = df.schema
    for name in path.split("."):
        if not isinstance(current_type, StructType) or name not in current_type.names:
            return lit(None).cast(data_type)
        current_type = current_type[name].dataType
    return col(path)


def unwrap_fields(df: DataFrame, column: str, leaf: str = "value") -> DataFrame:
    """Replace each struct field `column.x` with its nested value `column.x.leaf`."""
    names = map(quoted, df.schema[column].dataType.names)
    fields = ", ".join(
        f"{quoted(column)}.{name}.{quoted(leaf)} AS {name}" for name in names
    )
    return df.withColumn(column, expr(f"struct({fields})"))


def rename_fields(data_type: DataType, rename: Callable[[str], str]) -> DataType:
    """Recursively rename the struct fields in `data_type`. Cast a column to the result to apply the new names."""
    if isinstance(data_type, ArrayType):
        return ArrayType(rename_fields(data_type.elementType, rename))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(rename(f.name), rename_fields(f.dataType, rename))
                for f in data_type
            ]
        )
    return data_type


def _iter_leaf_fields(
    schema: StructType, keep: Collection[str] = (), path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of each non-struct field, also treating structs named in `keep` as leaves."""
    for field in schema:
        if isinstance(field.dataType, StructType) and field.name not in keep:
            yield from _iter_leaf_fields(field.dataType, keep, (*path, field.name))
        else:
            yield (*path, field.name), field.dataType


def _quote_field_path(path: Sequence[str]) -> str:
    return ".".join(map(quoted, path))


def flatten(
    df: DataFrame, keep: Collection[str] = (), separator: str = "_"
) -> DataFrame:
    """Flatten structs into `parent_child` columns. Arrays, maps and fields named in `keep` are left intact."""
    paths = [path for path, _ in _iter_leaf_fields(df.schema, keep)]
    return df.selectExpr(
        *(
            f"{_quote_field_path(path)} AS {quoted(separator.join(path))}"
            for path in paths
        )
    )


def flatten_indexed(df: DataFrame, key: str, separator: str = "_") -> DataFrame:
    """Flatten nested data of any depth or length to one (`key`, `field_name`, `field_value`) row per non-null leaf.

    Array elements are named by index, as in 'images_0_link'. Each array is exploded in a separate
    branch of the query plan that reads only the columns it needs. No shuffle is required.
    """

    def build_branches(nodes: DataFrame) -> Iterator[DataFrame]:
        def build_name_sql(path: Sequence[str], *index: str) -> str:
            parts = ["prefix", *map(sql_text, path[1:]), *index]
            return f"concat_ws({sql_text(separator)}, {', '.join(parts)})"

        leaves = []
        for path, data_type in _iter_leaf_fields(StructType([nodes.schema["node"]])):
            if isinstance(data_type, ArrayType):
                elements = nodes.selectExpr(
                    "id",
                    "prefix",
                    f"posexplode({_quote_field_path(path)}) AS (index, element)",
                )
                prefix_sql = f"{build_name_sql(path, 'string(index)')} AS prefix"
                yield from build_branches(
                    elements.selectExpr("id", prefix_sql, "element AS node")
                )
            else:
                leaves.append(
                    (build_name_sql(path), f"string({_quote_field_path(path)})")
                )
        if leaves:
            fields = ", ".join(
                f"struct({name} AS field_name, {value} AS field_value)"
                for name, value in leaves
            )
            yield nodes.selectExpr(f"id AS {quoted(key)}", f"inline(array({fields}))")

    value_cols_sql = ", ".join(quoted(name) for name in df.columns if name != key)
    root = df.selectExpr(
        f"{quoted(key)} AS id",
        "string(NULL) AS prefix",
        f"struct({value_cols_sql}) AS node",
    )
    return union_by_name(build_branches(root)).filter("field_value IS NOT NULL")


def null_struct_names(schema: StructType, separator: str = "_") -> Column:
    """Return the sorted, flattened names of a row's null structs, excluding those under a null parent."""

    def build_null_names_sql(
        value: str, path: list[str], data_type: DataType
    ) -> str | None:
        if isinstance(data_type, StructType):
            name_sql = f"array(concat_ws({sql_text(separator)}, {', '.join(path)}))"
            return f"IF({value} IS NULL, {name_sql}, {build_children_sql(value + '.', path, data_type)})"
        if isinstance(data_type, ArrayType):
            item = f"item_{len(path)}"
            index = f"index_{len(path)}"
            item_sql = build_null_names_sql(
                item, [*path, f"string({index})"], data_type.elementType
            )
            return (
                item_sql
                and f"coalesce(flatten(transform({value}, ({item}, {index}) -> {item_sql})), array())"
            )
        return None

    def build_children_sql(prefix: str, path: list[str], struct: StructType) -> str:
        arrays = (
            build_null_names_sql(
                prefix + quoted(f.name), [*path, sql_text(f.name)], f.dataType
            )
            for f in struct
        )
        return f"concat({', '.join(['CAST(array() AS ARRAY<STRING>)', *filter(None, arrays)])})"

    return expr(f"sort_array({build_children_sql('', [], schema)})")


def explode_series(
    df: DataFrame,
    time_col: str,
    measures: Mapping[str, str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Explode the `time_col` array into one row per element, with its `position`, `time` and each measure.

    `measures` maps output column names to parallel arrays. Missing or short arrays yield nulls, and
    values beyond the end of the time array are dropped.
    """
    measures_sql = ", ".join(
        f"get({source}, index) AS {quoted(name)}" for name, source in measures.items()
    )
    points_sql = f"transform({time_col}, (point, index) -> struct(index AS position, point AS time, {measures_sql}))"
    # Project before exploding, or a passthrough field of the arrays' parent struct would copy them to every row.
    projected = with_column_no_pushdown(df, "_points", expr(points_sql)).selectExpr(
        *passthrough_cols, "_points"
    )
    return projected.selectExpr("* EXCEPT (_points)", "inline(_points)")


def pivot_latest(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[str],
    value_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key and one column per pivot value, taking the latest `value_col` by `order_by`."""
    latest_sql = f"max_by({quoted(value_col)}, struct({', '.join(order_by)}))"
    columns = (
        f"{latest_sql} FILTER (WHERE {quoted(pivot_col)} = {sql_text(v)}) AS {quoted(v)}"
        for v in pivot_values
    )
    return df.groupBy(*keys).agg(*map(expr, columns))
