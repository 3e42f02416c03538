"""Column expressions for arrays of spans: structs with a zero-based `start` and an exclusive `end`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from landfall.llm.columns import let

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def merge_spans(spans: Column, touching: bool = False) -> Column:
    """Merge overlapping spans and return them sorted. If `touching` is set, also merge adjacent spans.

    Starts and ends are sorted independently; there is a gap wherever the n-th end precedes the next start.
    """

    def merge_sorted(bounds: Column) -> Column:
        def is_gap(end: Column, start: Column) -> Column:
            return coalesce(end < start if touching else end <= start, lit(True))

        starts = F.filter(
            bounds["starts"], lambda start, i: is_gap(get(bounds["ends"], i - 1), start)
        )
        ends = F.filter(
            bounds["ends"], lambda end, i: is_gap(end, get(bounds["starts"], i + 1))
        )
        return zip_with(starts, ends, span)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink each span of UTF-8 `data` so that it starts and ends on a character boundary."""

    def align_spans(text: Column) -> Column:
        def align_offset(offset: Column, step: int) -> Column:
            def skip_continuation_byte(pos: Column, _: Column) -> Column:
                is_continuation = slice_bytes(text, pos, pos + 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )
                return when(is_continuation, pos + step).otherwise(pos)

            return aggregate(sequence(lit(1), lit(3)), offset, skip_continuation_byte)

        return transform(
            spans,
            lambda s: span(align_offset(s["start"], 1), align_offset(s["end"], -1)),
        )

    return let(data, align_spans)


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of binary `data` with `replacement`. The spans must be sorted and disjoint."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(data).cast("long"))

    def join_remaining_parts(content: Column) -> Column:
        # Casts between binary and string do not validate UTF-8, so a span may end inside a character.
        parts = zip_with(
            starts,
            ends,
            lambda start, end: slice_bytes(content, start, end).cast("string"),
        )
        return array_join(parts, replacement).cast("binary")

    return when(size(spans) > 0, let(data, join_remaining_parts)).otherwise(data)
