"""Translate text columns with batched calls from the executors to an external service."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Takes texts and returns their translations in order, with None for each failure. Spark may retry a
# task, so a translator must be safe to call again with the same input.
Translator = Callable[[list[str]], Sequence[str | None]]

ROWS_PER_REQUEST = 64
# Sent after an entire request fails, to distinguish a service outage from a bad request.
HEALTH_CHECK_TEXT = "hola"
# Prefixes for `failure`: the service is unavailable, or it rejected this particular row.
OUTAGE, REFUSED = "outage", "refused"


def _is_healthy(translator: Translator) -> bool:
    try:
        return translator([HEALTH_CHECK_TEXT])[0] is not None
    except Exception:
        return False


def _translate_rows(
    rows: list[dict], columns: Sequence[str], translator: Translator
) -> list[dict]:
    """Translate rows and record any `failure`. If a healthy service rejects a batch, bisect it to isolate bad rows."""
    texts = list(
        dict.fromkeys(
            row[name] for row in rows for name in columns if row[name] is not None
        )
    )
    try:
        translations, error = (
            dict(zip(texts, translator(texts) if texts else [], strict=True)),
            None,
        )
    except Exception as exc:
        translations, error = dict.fromkeys(texts), exc
    is_down = (
        bool(texts)
        and set(translations.values()) == {None}
        and not _is_healthy(translator)
    )
    if error and not is_down and len(rows) > 1:
        halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        return [
            row for half in halves for row in _translate_rows(half, columns, translator)
        ]

    def build_output_row(row: dict) -> dict:
        failed = any(
            row[name] is not None and translations[row[name]] is None
            for name in columns
        )
        failure = f"{OUTAGE if is_down else REFUSED}: {error!r}" if failed else None
        return {
            **row,
            **{name: translations.get(row[name]) for name in columns},
            "failure": failure,
        }

    return list(map(build_output_row, rows))


def translate(
    df: DataFrame, columns: Mapping[str, str], translator: Translator
) -> DataFrame:
    """Translate each column in `columns` and rename it to its mapped name. Nulls are preserved.

    Adds a `failure` column with the failure reason, or null if all of the row's texts were translated.
    """
    source_columns = list(columns)

    def translate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_REQUEST):
                rows = batch.slice(start, ROWS_PER_REQUEST).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    _translate_rows(rows, source_columns, translator), batch.schema
                )

    requests = df.withColumn("failure", expr("string(NULL)"))
    return requests.mapInArrow(
        translate_batches, requests.schema.toNullable()
    ).withColumnsRenamed(dict(columns))
