"""Parse records from a column of XML documents.

Spark's XML functions either accept malformed documents or fail the job on them, so the standard
library's C parser is used both to check well-formedness and to extract the records.
"""

from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from landfall.runtime.sizing import spread
from landfall.schemas import INT, STRING, build_struct, texts, drop_fields


def _root(document: str | None) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None


def _element_text(element: ElementTree.Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())


def is_well_formed(document: Column) -> Column:
    """Return whether each value is a single well-formed XML document; false for null."""

    def check(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_root(text.as_py()) is not None for text in documents], pa.bool_()
        )

    return arrow_udf(check, "boolean")(document)


def parse_xml_records(
    documents: DataFrame,
    column: str,
    row_tag: str,
    scalar_paths: Mapping[str, str],
    array_paths: Mapping[str, str],
) -> DataFrame:
    """Return one row per `row_tag` element directly under the root of each well-formed document in `column`.

    The output has the other input columns, a zero-based `position`, and untrimmed text extracted by element
    path: the first match for each entry in `scalar_paths`, and all matches for each entry in `array_paths`.
    """
    passthrough_schema = drop_fields(documents.schema, column)
    record_schema = build_struct(
        position=INT,
        **texts(*scalar_paths),
        **dict.fromkeys(array_paths, ArrayType(STRING))
    )
    arrow_schema = to_arrow_schema(record_schema)

    def parse_record(position: int, element: ElementTree.Element) -> dict:
        scalars = {
            name: _element_text(element.find(path))
            for name, path in scalar_paths.items()
        }
        arrays = {
            name: [_element_text(item) for item in element.iterfind(path)]
            for name, path in array_paths.items()
        }
        return {"position": position, **scalars, **arrays}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records = [], []
            for row_index, document in enumerate(batch[column]):
                root = _root(document.as_py())
                for position, element in enumerate(
                    [] if root is None else root.findall(row_tag)
                ):
                    row_indices.append(row_index)
                    records.append(parse_record(position, element))
            passthrough = batch.select(passthrough_schema.names).take(
                pa.array(row_indices, pa.int32())
            )
            parsed = pa.RecordBatch.from_pylist(records, arrow_schema)
            yield pa.record_batch(
                [*passthrough.columns, *parsed.columns],
                [*passthrough_schema.names, *record_schema.names],
            )

    return spread(documents).mapInArrow(
        parse_batches, StructType([*passthrough_schema, *record_schema])
    )
