"""Profile the fields and types observed in the JSON sources."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.plans.extraction.payloads import (
    JSON_SOURCES,
    read_payloads,
    parse_json_payloads,
)
from landfall.runtime.sizing import spread
from landfall.schemas import LONG, build_struct, texts

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_KEY = ("source", "path", "json_type")
_FIELD_COUNTS_SCHEMA = build_struct(
    **texts(*_FIELD_KEY), value_count=LONG, payload_count=LONG
)


def _iter_json_paths(body: str) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value in a document, including objects and arrays."""
    stack = [("$", json.loads(body, parse_int=float))]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", member) for key, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)


def count_fields(payloads: DataFrame) -> DataFrame:
    """Count values and valid payloads by source, path and JSON type.

    Spark expressions cannot recurse to an arbitrary depth, so tasks traverse the documents and emit
    partial counts per Arrow batch, which Spark then sums.
    """
    arrow_schema = to_arrow_schema(_FIELD_COUNTS_SCHEMA)

    def count_batch_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts, payload_counts = Counter(), Counter()
            for source, body in zip(batch["source"].to_pylist(), batch["body"]):
                for field, count in Counter(_iter_json_paths(body.as_py())).items():
                    value_counts[source, *field] += count
                    payload_counts[source, *field] += 1
            rows = [
                dict(
                    zip(
                        _FIELD_COUNTS_SCHEMA.names,
                        (*key, value_counts[key], payload_counts[key]),
                    )
                )
                for key in value_counts
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    bodies = (
        parse_json_payloads(spread(payloads))
        .where("status = 'ok'")
        .select("source", "body")
    )
    agg_exprs = expr("sum(value_count) AS value_count"), expr(
        "sum(payload_count) AS payload_count"
    )
    return (
        bodies.mapInArrow(count_batch_fields, _FIELD_COUNTS_SCHEMA)
        .groupBy(*_FIELD_KEY)
        .agg(*agg_exprs)
    )


def payload_field_census(spark: SparkSession, source: str) -> DataFrame:
    """Profile the fields and types in the JSON sources to detect schema drift before decoding."""
    return count_fields(read_payloads(spark, source, *JSON_SOURCES))
