"""Readers and writers for XML feeds of flat records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, regexp_replace, transform
from pyspark.sql.types import StringType, StructType

from landfall.functions.columns import join_quoted_names
from landfall.functions.text import blank_to_null

# Characters outside the Char production of XML 1.0.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def _map_string_columns(
    df: DataFrame, transform_fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply `transform_fn` to every string column.

    A single array transform keeps the generated code for wide tables small enough for the JVM to compile.
    """
    names = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    mapped_df = df.withColumn(
        "_texts", transform(expr(f"array({join_quoted_names(names)})"), transform_fn)
    )
    return mapped_df.withColumns(
        {name: expr(f"_texts[{index}]") for index, name in enumerate(names)}
    ).drop("_texts")


def _sanitize_xml_text(text: Column) -> Column:
    return regexp_replace(regexp_replace(text, _INVALID_XML_CHARS, ""), "\r\n?", "\n")


def write_xml(
    df: DataFrame, path: str, row_tag: str, root_tag: str, *, mode: str = "error"
) -> None:
    """Write well-formed UTF-8 XML with one child element per non-null column, using the given Spark save mode.

    Invalid XML characters are removed, and line endings are normalized to line feeds, as XML parsers do.
    """
    sanitized_df = _map_string_columns(df, _sanitize_xml_text)
    sanitized_df.write.mode(mode).options(rowTag=row_tag, rootTag=root_tag).format(
        "xml"
    ).save(path)


def build_xml_reader(
    spark: SparkSession, schema: StructType, row_tag: str
) -> DataFrameReader:
    """Build a reader that yields one row per `row_tag` element, preserves whitespace and fails on malformed files."""
    options = {
        "rowTag": row_tag,
        "recursiveFileLookup": True,
        "ignoreSurroundingSpaces": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).format("xml")


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim string columns and convert blanks to null, since XML does not distinguish indentation from content."""
    return _map_string_columns(df, blank_to_null)


def read_xml(
    spark: SparkSession, root: str, schema: StructType, row_tag: str
) -> DataFrame:
    """Read flat records, such as those written by `write_xml`. Strings are trimmed, and null if missing or blank."""
    return trim_string_columns(build_xml_reader(spark, schema, row_tag).load(root))
