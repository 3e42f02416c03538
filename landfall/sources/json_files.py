"""Read and write JSON Lines and files containing a single pretty-printed JSON array."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from landfall.functions.columns import quoted, join_quoted_names
from landfall.functions.json_values import parse_json_object
from landfall.functions.text import has_text
from landfall.operators.reshape import with_column_no_pushdown
from landfall.runtime.sizing import rebalance_for_write, partitioned_write_conf
from landfall.schemas import build_struct
from landfall.sources.files import FILE_COLUMNS, Files, InputError, with_line_no
from landfall.sources.paths import with_file_path
from landfall.sources.text_files import bundle_lines

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# JSON array files are not splittable (one task parses the whole file), so keep them small.
ROWS_PER_ARRAY_FILE = 1000
_CORRUPT_RECORD_COLUMN = "_misfit"


def write_json_lines(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write one JSON object per line, including null fields, with the given save mode."""
    if partition_by:
        df = rebalance_for_write(df, partition_by)
    with partitioned_write_conf(df.sparkSession):
        df.write.mode(mode).options(**WRITE_OPTIONS).partitionBy(*partition_by).json(
            path
        )


def read_json_lines(
    spark: SparkSession, root: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines into (valid, rejected) DataFrames. Every non-blank line appears in exactly one of them.

    A whole line is rejected if it is not a single complete JSON object or if a value does not match `schema`.
    Rejected records contain the `file_path`, the raw `line` and a `reason`.
    """
    raw_df = spark.read.option("recursiveFileLookup", True).text(root)
    lines_df = (
        with_file_path(raw_df, root)
        .withColumnRenamed("value", "line")
        .filter(has_text("line"))
    )
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = from_json(
        "line", parse_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    parsed_df = with_column_no_pushdown(
        lines_df, "parsed", when(parse_json_object("line").isNotNull(), parsed)
    )
    reason_expr = f"CASE WHEN parsed IS NULL THEN 'malformed' WHEN parsed.{_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'misfit' END"
    parsed_df = parsed_df.withColumn("reason", F.expr(reason_expr))
    valid_df = (
        parsed_df.filter("reason IS NULL")
        .select("parsed.*")
        .drop(_CORRUPT_RECORD_COLUMN)
    )
    return valid_df, parsed_df.filter("reason IS NOT NULL").select(
        "file_path", "line", "reason"
    )


def _to_pretty_json(columns: Iterable[str]) -> Column:
    return to_json(
        F.expr(f"struct({join_quoted_names(columns)})"),
        {**WRITE_OPTIONS, "pretty": "true"},
    )


def _format_json_array(elements: Column) -> Column:
    return concat(lit("[\n"), array_join(elements, ",\n"), lit("\n]"))


def write_json_arrays(
    df: DataFrame,
    path: str,
    partition_column: str,
    id_column: str,
    *,
    rows_per_file: int = ROWS_PER_ARRAY_FILE,
    mode: str = "error",
) -> None:
    """Write pretty-printed JSON arrays of about `rows_per_file` rows, partitioned by `partition_column`."""
    elements_df = df.withColumn(
        "_element",
        _to_pretty_json(name for name in df.columns if name != partition_column),
    )
    batches_df = bundle_lines(
        elements_df, partition_column, "_element", id_column, rows_per_file
    )
    arrays_df = batches_df.select(partition_column, _format_json_array(col("lines")))
    arrays_df.write.mode(mode).option("maxRecordsPerFile", 1).partitionBy(
        partition_column
    ).text(path)


def write_ordered_json_arrays(
    df: DataFrame,
    path: str,
    batch_keys: Sequence[str],
    position_column: str,
    *,
    mode: str = "error",
) -> None:
    """Write pretty-printed JSON arrays, sorted by `batch_keys` and `position_column` when read in file name order.

    The sort columns are not written. Each batch gets its own file, and large batches are split across several.
    """
    element = _to_pretty_json(
        name for name in df.columns if name not in (*batch_keys, position_column)
    )
    part_index = floor(col(position_column) / ROWS_PER_ARRAY_FILE).alias("_part")
    elements_df = df.select(
        *batch_keys,
        part_index,
        struct(position_column, element.alias("text")).alias("_element"),
    )
    grouped = elements_df.repartitionByRange(*batch_keys, "_part").groupBy(
        *batch_keys, "_part"
    )
    arrays_df = grouped.agg(
        _format_json_array(sort_array(collect_list("_element"))["text"]).alias("_array")
    )
    sorted_df = arrays_df.sortWithinPartitions(*batch_keys, "_part").select("_array")
    sorted_df.write.mode(mode).option("maxRecordsPerFile", 1).text(path)


def _with_field_aliases(
    data_type: DataType, get_aliases: Callable[[str], Sequence[str]]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_field_aliases(data_type.elementType, get_aliases))
    if isinstance(data_type, StructType):
        fields = {
            name: field.dataType
            for field in data_type
            for name in get_aliases(field.name)
        }
        return build_struct(
            **{
                name: _with_field_aliases(field_type, get_aliases)
                for name, field_type in fields.items()
            }
        )
    return data_type


def _build_field_exprs(
    prefix: str, schema: StructType, get_aliases: Callable[[str], Sequence[str]]
) -> list[str]:
    """Build a SQL expression for each field in `schema` that coalesces its source aliases."""

    def conform_to_type(expr: str, data_type: DataType) -> str:
        if _with_field_aliases(data_type, get_aliases) == data_type:
            return expr
        if isinstance(data_type, ArrayType):
            return f"transform({expr}, item -> {conform_to_type('item', data_type.elementType)})"
        return f"IF({expr} IS NULL, NULL, struct({', '.join(_build_field_exprs(f'{expr}.', data_type, get_aliases))}))"

    def coalesce_aliases(field: StructField) -> str:
        return f"coalesce({', '.join(prefix + quoted(name) for name in get_aliases(field.name))})"

    return [
        f"{conform_to_type(coalesce_aliases(field), field.dataType)} AS {quoted(field.name)}"
        for field in schema
    ]


def _elements(files: Files, schema: StructType, envelope: str | None) -> DataFrame:
    """Explode each file's array (top-level or under the `envelope` key) into `element` rows with `FILE_COLUMNS`."""
    read_schema = (
        StructType([*schema, StructField(envelope, ArrayType(schema))])
        if envelope
        else schema
    )
    raw_df = files.scan(
        files.spark.read.format("json")
        .schema(read_schema)
        .options(multiLine=True, mode="FAILFAST")
    )
    singleton_expr = f"array(struct({join_quoted_names(schema.names)}))"
    array_expr = (
        f"coalesce({quoted(envelope)}, {singleton_expr})"
        if envelope
        else singleton_expr
    )
    return with_line_no(
        raw_df.selectExpr("file_path", "landed_at", f"explode({array_expr}) AS element")
    )


def read_json_arrays(
    files: Files,
    schema: StructType,
    get_aliases: Callable[[str], Sequence[str]] = lambda name: [name],
    envelope: str | None = None,
) -> DataFrame:
    """Read each file's JSON array (top-level or under `envelope`) as one row per element, with `FILE_COLUMNS`.

    `get_aliases` returns the accepted source keys for a schema field at any nesting depth. A malformed file
    fails the read.
    """
    elements_df = _elements(files, _with_field_aliases(schema, get_aliases), envelope)
    return elements_df.selectExpr(
        *_build_field_exprs("element.", schema, get_aliases), *FILE_COLUMNS.names
    )


def require_json_key(files: Files, key: str, envelope: str | None = None) -> None:
    """Raise `InputError` if a file has elements but none contains `key`. A null value counts as present."""
    if not files.paths:
        return
    by_file = _elements(files, build_struct(**{key: VariantType()}), envelope).groupBy(
        "file_path"
    )
    if (
        invalid_file := by_file.agg(count(f"element.{quoted(key)}").alias("keyed"))
        .filter("keyed = 0")
        .first()
    ):
        raise InputError(f"{files.root}/{invalid_file.file_path} lacks {key}")
