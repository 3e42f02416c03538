"""Strict JSON decoding on top of Spark's VARIANT type.

`from_json` drops an entire array if one element has the wrong type, and coerces numbers to strings. With VARIANT,
a payload is parsed once and each value is type-checked separately: values that don't match the schema become null.
Spark rebuilds every nested VARIANT it extracts, so extractions are kept to a minimum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from landfall.functions.columns import quoted, sql_text

_END_SENTINEL = "end of body"


def parse_json_object(
    json_col: str, path: str = "$", sql_type: str = "variant"
) -> Column:
    """Parse a string column as VARIANT, returning null unless it is exactly one complete JSON object.

    Pass `path` and `sql_type` to extract only part of the object.
    """
    # Spark stops parsing after the first value. Wrap the payload in an array with a sentinel to detect trailing text.
    wrapped = f"""try_parse_json(concat('[', {json_col}, ',"{_END_SENTINEL}"]'))"""
    is_valid = f"{_variant_get_sql('items', '$[1]', 'string')} = '{_END_SENTINEL}' AND {_variant_get_sql('items', '$[2]', 'variant')} IS NULL"
    validated = f"IF({is_valid}, {_variant_get_sql('items', '$[0]' + path.removeprefix('$'), sql_type)}, NULL)"
    return F.expr(
        rf"IF({json_col} RLIKE r'\A\s*\{{', transform(array({wrapped}), items -> {validated})[0], NULL)"
    )


def json_value(variant: str, path: str, data_type: DataType) -> Column:
    """Decode the value at `path` in a VARIANT column as `data_type`. Supports nested types."""
    return F.expr(_decode_variant_sql(variant, path, data_type, depth=0))


def json_records(variant: str, path: str, schema: StructType) -> Column:
    """Decode the array of structs at `path`, treating a single object as a one-element array."""
    records = json_value(variant, path, ArrayType(schema))
    return coalesce(records, array_compact(array(json_value(variant, path, schema))))


def _compatible_types_pattern(data_type: DataType) -> str | None:
    """Return a regex for the `schema_of_variant` type names compatible with a scalar type, or None if unsupported."""
    patterns = {
        StringType: "STRING",
        IntegralType: "BIGINT",
        DoubleType: "(BIGINT|DOUBLE|DECIMAL[(0-9,)]+)",
    }
    return next(
        (
            pattern
            for scalar_type, pattern in patterns.items()
            if isinstance(data_type, scalar_type)
        ),
        None,
    )


def _variant_get_sql(variant: str, path: str, sql_type: str) -> str:
    return f"try_variant_get({variant}, {sql_text(path)}, {sql_text(sql_type)})"


def _intermediate_type(data_type: DataType) -> str:
    """Return a SQL type that keeps the structs and struct arrays of `data_type` and uses VARIANT for the rest."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(field.name)}: {_intermediate_type(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        return f"array<{_intermediate_type(data_type.elementType)}>"
    return "variant"


def _convert_intermediate_sql(expr: str, data_type: DataType, depth: int) -> str:
    """Build SQL that converts `expr` from `_intermediate_type(data_type)` to `data_type`."""
    if isinstance(data_type, StructType):
        values = {
            f.name: _convert_intermediate_sql(
                f"{expr}.{quoted(f.name)}", f.dataType, depth
            )
            for f in data_type
        }
        fields = ", ".join(
            f"{sql_text(name)}, {value}" for name, value in values.items()
        )
        return f"IF({expr} IS NULL, NULL, named_struct({fields}))"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        item = f"item_{depth}"
        return f"transform({expr}, {item} -> {_convert_intermediate_sql(item, data_type.elementType, depth + 1)})"
    return _decode_variant_sql(expr, "$", data_type, depth)


def _decode_variant_sql(
    variant: str, path: str, data_type: DataType, depth: int
) -> str:
    def extract_as(sql_type: str) -> str:
        return _variant_get_sql(variant, path, sql_type)

    def extract_if_compatible(type_pattern: str, fallback: str) -> str:
        raw_value = variant if path == "$" else extract_as("variant")
        type_check = (
            f"= '{type_pattern}'"
            if type_pattern.isalpha()
            else f"RLIKE '^{type_pattern}$'"
        )
        return f"IF(schema_of_variant({raw_value}) {type_check}, {extract_as(data_type.simpleString())}, {fallback})"

    item = f"item_{depth}"
    if type_pattern := _compatible_types_pattern(data_type):
        return extract_if_compatible(type_pattern, "NULL")
    if isinstance(data_type, ArrayType):
        element = _decode_variant_sql(item, "$", data_type.elementType, depth + 1)
        elementwise_sql = (
            f"transform({extract_as('array<variant>')}, {item} -> {element})"
        )
        # Fast path: scalar arrays almost always match the declared type, and a single cast is several times faster.
        type_pattern = _compatible_types_pattern(data_type.elementType)
        return (
            extract_if_compatible(f"ARRAY<{type_pattern}>", elementwise_sql)
            if type_pattern
            else elementwise_sql
        )
    if isinstance(data_type, MapType):
        value = _decode_variant_sql(item, "$", data_type.valueType, depth + 1)
        return f"transform_values({extract_as('map<string,variant>')}, (key_{depth}, {item}) -> {value})"
    if isinstance(data_type, StructType):
        # Extract all fields in one pass; a path lookup per field would start from the root each time.
        return f"transform(array({extract_as(_intermediate_type(data_type))}), {item} -> {_convert_intermediate_sql(item, data_type, depth + 1)})[0]"
    raise TypeError(f"JSON values cannot be decoded as {data_type.simpleString()}")
