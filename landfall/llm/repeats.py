"""Exact substring deduplication: find repeats of a minimum byte length using a suffix array sharded by content.

1. Split texts into segments so that all copies of a window fall in segments of the same bucket (`segments`).
2. Shuffle only hashes to find the buckets with more than one segment. This filters out most of the corpus.
3. Deduplicate identical segments, so the cost of a passage does not depend on its number of copies. The bytes
   of each distinct segment are fetched once.
4. In each task, build the enhanced suffix array of its buckets and scan it for maximal repeats (`suffix_array`).
   A bucket with too many distinct segments for one task is split recursively using these same steps.
5. Join the matches in each distinct segment back to all of its copies.

Texts are treated as UTF-8 bytes. A repeat never crosses a text boundary, but may occur twice in one text, possibly
overlapping itself. Every row is a separate text: a duplicate row counts as a copy, and IDs may be null or non-unique.

Repeats of a minimum word count are found the same way, after replacing each word with its hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lag,
    least,
    lit,
    nvl,
    octet_length,
    regexp_count,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from landfall.llm.batches import (
    iter_chunks,
    map_texts,
    set_default_batch_size,
    concat_ranges,
)
from landfall.llm.columns import document_key, let, once, packed
from landfall.llm.lookups import bloom_filter_join
from landfall.llm.segments import SEGMENT_COLUMNS, Cut, split_into_segments
from landfall.llm.spans import (
    SPANS_TYPE,
    slice_bytes,
    merge_spans,
    span,
    align_to_char_boundaries,
    replace_spans,
)
from landfall.llm.suffix_array import layers, find_maximal_repeats
from landfall.llm.words import split_words
from landfall.operators.joins import anti_join, keep_allowed, skew_safe_join
from landfall.runtime.scratch import Materializer, materialize, workspace
from landfall.runtime.sizing import repartition_across_cores

# Approximate number of distinct segments a task indexes at a time, and the maximum it accepts in one bucket.
SEGMENTS_PER_INDEX = 10_000
MAX_BUCKET_SEGMENTS = 30_000

_SEGMENT_KEY = ["bucket", "digest"]
_WORD_HASH_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class _Index:
    """Index of the distinct segments in complete buckets. A duplicated segment is added twice so it matches itself."""

    rows: np.ndarray
    segments: list[bytes]
    leads: np.ndarray
    cut: Cut

    @classmethod
    def of(cls, table: pa.Table, cut: Cut) -> "_Index":
        rows = np.repeat(
            np.arange(len(table)), np.minimum(table["copies"].to_numpy(), 2)
        )
        return cls(
            rows,
            table["data"].to_numpy()[rows].tolist(),
            table["lead"].to_numpy()[rows],
            cut,
        )

    def covered(self) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield the span of each segment covered by repeats. It is contiguous, as all windows in a segment overlap."""
        starts, ends = np.zeros((2, len(self.rows)), np.int64)
        for layer in layers(self.segments, self.leads, self.cut):
            max_lengths = np.zeros(len(layer.segments), np.int32)
            for length, low, high in reversed(
                find_maximal_repeats(layer, self.cut.window)
            ):
                max_lengths[low:high] = length
            entries = layer.segments[max_lengths > 0]
            starts[entries] = self.leads[entries] - layer.distance
            ends[entries] = np.maximum(
                ends[entries], starts[entries] + max_lengths[max_lengths > 0]
            )
        mask = (ends > 0) & self._is_first_entry()
        yield self.rows[mask], {
            "first": starts[mask],
            "end": ends[mask],
            "repeat": pa.nulls(mask.sum(), pa.binary()),
        }

    def occurrences(self) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield every occurrence of each maximal repeat, with its digest in the `repeat` column."""
        is_first_entry = self._is_first_entry()
        for layer in layers(self.segments, self.leads, self.cut):
            length, low, high = (
                np.array(find_maximal_repeats(layer, self.cut.window), np.int64)
                .reshape(-1, 3)
                .T
            )
            starts = np.int64(self.leads[layer.segments] - layer.distance)
            representatives = zip(
                layer.segments[low], starts[low], starts[low] + length
            )
            digests = pa.array(
                [xxh3_128_digest(self.segments[i][a:b]) for i, a, b in representatives],
                pa.binary(),
            )
            suffix = concat_ranges(low, high - low)
            repeat = np.repeat(np.arange(len(low)), high - low)
            mask = is_first_entry[layer.segments[suffix]]
            suffix, repeat = suffix[mask], repeat[mask]
            columns = {
                "first": starts[suffix],
                "end": starts[suffix] + length[repeat],
                "repeat": digests.take(repeat),
            }
            yield self.rows[layer.segments[suffix]], columns

    def _is_first_entry(self) -> np.ndarray:
        return np.diff(self.rows, prepend=-1) != 0


_Reporter = Callable[[_Index], Iterator[tuple[np.ndarray, dict]]]
# Encodes a chunk of texts into the bytes to search instead of the raw text.
_Encoder = Callable[[pa.Array], pa.Array]


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables without splitting a bucket. The input must be sorted by bucket."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= SEGMENTS_PER_INDEX:
            table = pa.Table.from_batches(buffered)
            buckets = table["bucket"].to_numpy()
            if last_bucket_start := np.searchsorted(buckets, buckets[-1]):
                yield table[:last_bucket_start]
                buffered = table[last_bucket_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_shared_segments(
    texts: DataFrame, cut: Cut, store: Materializer, encode: _Encoder | None
) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "data"):
            rows, columns = split_into_segments(
                encode(chunk["data"]) if encode else chunk["data"], cut
            )
            yield pa.record_batch({"owner": chunk["owner"].take(rows)} | columns)

    with workspace(texts.sparkSession) as store_temp:
        schema = (
            f"owner {texts.schema['owner'].dataType.simpleString()}, {SEGMENT_COLUMNS}"
        )
        segments = store_temp(texts.mapInArrow(segment_batches, schema))
        shared_buckets = segments.groupBy("bucket").count().filter("count > 1")
        return store(keep_allowed(segments, shared_buckets, ["bucket"]))


def _fetch_distinct_segments(
    texts: DataFrame, segments: DataFrame, store: Materializer, encode: _Encoder | None
) -> DataFrame:
    representative = F.min(struct("owner", "start", "size", "lead")).alias("one")
    distinct_segments = segments.groupBy(_SEGMENT_KEY).agg(
        count("*").alias("copies"), representative
    )
    segments_to_fetch = collect_list(
        struct(*_SEGMENT_KEY, "copies", "one.start", "one.size", "one.lead")
    )
    by_owner = store(
        distinct_segments.groupBy("one.owner").agg(segments_to_fetch.alias("wanted"))
    )
    data = slice_bytes(col("data"), col("start"), col("start") + col("size"))
    owners = bloom_filter_join(texts, by_owner, "owner")
    if encode:
        owners = owners.withColumn("data", map_texts("data", encode, "binary"))
    fetched = owners.select("data", inline("wanted"))
    # Duplicate rows share an owner key and each emits the same segments, so deduplicate the result.
    return fetched.select(
        *_SEGMENT_KEY, "copies", "lead", data.alias("data")
    ).distinct()


def _scan(distinct_segments: DataFrame, cut: Cut, report: _Reporter) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_buckets(batches):
            keys = {name: table[name].to_numpy() for name in _SEGMENT_KEY}
            for rows, columns in report(_Index.of(table, cut)):
                if len(rows):
                    yield pa.record_batch(
                        {name: values[rows] for name, values in keys.items()} | columns
                    )

    by_bucket = repartition_across_cores(
        distinct_segments, "bucket"
    ).sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        scan_partition,
        "bucket bigint, digest bigint, first bigint, end bigint, repeat binary",
    )


def _find_repeats(
    texts: DataFrame,
    cut: Cut,
    report: _Reporter,
    max_bucket_size: int,
    store: Materializer,
    encode: _Encoder | None = None,
) -> DataFrame:
    """Return the matches `report` finds in each owner's `data`, as rows of `owner`, `first`, `end` and `repeat`."""
    segments = _find_shared_segments(texts, cut, store, encode)
    distinct_segments = store(_fetch_distinct_segments(texts, segments, store, encode))
    oversized = (
        distinct_segments.groupBy("bucket")
        .count()
        .filter(col("count") > max_bucket_size)
    )
    if cut.spread == 1 or not oversized.count():
        matches = _scan(distinct_segments, cut, report)
    else:
        oversized = store(oversized)
        entries = explode(
            array_repeat("data", least("copies", lit(2)).cast("int"))
        ).alias("data")
        segment_texts = keep_allowed(distinct_segments, oversized, ["bucket"]).select(
            struct(*_SEGMENT_KEY).alias("owner"), entries
        )
        finer_matches = _find_repeats(
            repartition_across_cores(segment_texts, "owner"),
            cut.finer(),
            report,
            max_bucket_size,
            store,
        ).distinct()
        matches = _scan(
            anti_join(distinct_segments, oversized, ["bucket"]), cut, report
        )
        matches = matches.union(
            finer_matches.select("owner.*", "first", "end", "repeat")
        )
    occurrences = skew_safe_join(segments, matches, _SEGMENT_KEY)
    return occurrences.selectExpr(
        "owner", "start + first AS first", "start + end AS end", "repeat"
    )


def _filter_long_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    set_default_batch_size(docs.sparkSession)
    texts = docs.select(
        document_key().alias("owner"), col("text").cast("binary").alias("data")
    )
    return texts.filter(octet_length("data") >= min_bytes)


def _find_document_repeats(
    docs: DataFrame,
    min_bytes: int,
    report: _Reporter,
    max_bucket_size: int,
    store: Materializer,
) -> DataFrame:
    return _find_repeats(
        _filter_long_texts(docs, min_bytes),
        Cut.coarsest(min_bytes),
        report,
        max_bucket_size,
        store,
    )


def _merge_repeat_parts(
    parts: DataFrame, min_bytes: int, store: Materializer
) -> DataFrame:
    """Merge the parts of repeats longer than a segment. Parts of one repeat overlap and recur at the same locations."""
    origins = parts.groupBy("repeat").agg(
        F.min(struct("owner", "first", "end")).alias("origin")
    )
    with_origins = store(skew_safe_join(parts, origins, ["repeat"]))
    location_hash = xxhash64("owner", col("first") - col("origin.first")).cast(
        "decimal(38, 0)"
    )
    patterns = with_origins.groupBy("repeat", "origin").agg(
        F.sum(location_hash).alias("pattern"), count("*").alias("copies")
    )

    partition_cols = ["origin.owner", "pattern"]
    offset_window = Window.partitionBy(partition_cols).orderBy("origin.first")
    overlap = lag("origin.end").over(offset_window) - col("origin.first")
    with_start_flags = patterns.withColumn("begins", ~overlap.eqNullSafe(min_bytes - 1))
    chains = with_start_flags.withColumn(
        "chain", count_if("begins").over(offset_window)
    )
    n_bytes = F.max("origin.end").over(
        Window.partitionBy(*partition_cols, "chain")
    ) - col("origin.first")
    chain_heads = (
        chains.withColumn("n_bytes", n_bytes)
        .filter("begins")
        .select("repeat", "n_bytes", "copies")
    )
    return skew_safe_join(with_origins, chain_heads, ["repeat"]).selectExpr(
        "lower(hex(repeat)) AS group_id",
        "n_bytes",
        "copies AS n_occurrences",
        "owner.doc_id",
        "first AS start",
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 400, max_bucket_size: int = MAX_BUCKET_SEGMENTS
) -> DataFrame:
    """Return maximal repeats, one row per occurrence: `group_id`, `n_bytes`, `n_occurrences`, `doc_id`, `start`.

    A group lists every occurrence of its byte sequence in the corpus. A repeat that contains a more frequent one may
    be split into two groups, one on either side, so the output does not grow quadratically with the number of copies.
    """
    with workspace(docs.sparkSession) as store:
        parts = store(
            _find_document_repeats(
                docs, min_bytes, _Index.occurrences, max_bucket_size, store
            )
        )
        return materialize(_merge_repeat_parts(parts, min_bytes, store))


def _merge_covered_spans(covered: DataFrame, output_col: str) -> DataFrame:
    by_owner = covered.groupBy("owner").agg(
        collect_set(span(col("first"), col("end"))).alias(output_col)
    )
    return by_owner.withColumn(output_col, merge_spans(col(output_col), touching=True))


def _hash_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts, lower_case=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, words.vocabulary()), _WORD_HASH_DTYPE)
    buffers = [
        None,
        pa.py_buffer(words.bounds * _WORD_HASH_DTYPE.itemsize),
        pa.py_buffer(hashes[words.codes]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
        pa.binary()
    )


def _find_repeated_passages(
    docs: DataFrame, min_words: int, max_bucket_size: int, store: Materializer
) -> DataFrame:
    """Return each `owner` with repeats of at least `min_words` words, and the covered word spans as `passages`."""
    texts = _filter_long_texts(docs, 2 * min_words - 1)
    hash_size = _WORD_HASH_DTYPE.itemsize
    with workspace(docs.sparkSession) as store_temp:
        covered = _find_repeats(
            texts,
            Cut.coarsest(min_words * hash_size),
            _Index.covered,
            max_bucket_size,
            store_temp,
            _hash_words,
        )
        # Hashes of different words can share leading or trailing bytes, so count only fully matched hashes.
        word_spans = covered.selectExpr(
            "owner",
            f"(first + {hash_size - 1}) DIV {hash_size} AS first",
            f"end DIV {hash_size} AS end",
        )
        return store(_merge_covered_spans(word_spans, "passages"))


def _with_repeat_spans(
    docs: DataFrame,
    min_bytes: int,
    max_bucket_size: int,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each `row` with its text as binary `data`, its merged repeat `spans` and, optionally, its `passages`."""
    with workspace(docs.sparkSession) as store:
        # Run the word-level search first so its temporary tables are dropped before the byte-level search starts.
        passages = (
            None
            if passage_words is None
            else _find_repeated_passages(docs, passage_words, max_bucket_size, store)
        )
        spans = _merge_covered_spans(
            _find_document_repeats(
                docs, min_bytes, _Index.covered, max_bucket_size, store
            ),
            "spans",
        )
        matches = materialize(
            spans if passages is None else spans.join(passages, "owner", "full")
        )
    joined = bloom_filter_join(
        packed(docs).withColumn("owner", document_key("row.doc_id", "row.text")),
        matches,
        "owner",
        "left",
    )
    span_cols = [
        nvl(name, array().cast(SPANS_TYPE)).alias(name)
        for name in matches.columns
        if name != "owner"
    ]
    return joined.select(
        "row", col("row.text").cast("binary").alias("data"), *span_cols
    )


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket_size: int = MAX_BUCKET_SEGMENTS,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, the byte `spans` covered by repeats, and the remaining bytes as `kept`.

    The spans cover every occurrence of a repeat, including the first. Null text is treated as empty.

    If `passage_words` is set, a second search adds `passages`: the spans, in word offsets, covered by repeats of at
    least that many words, regardless of byte length. Matching is case-sensitive, and words are split on any ASCII
    whitespace. Passages do not affect `kept`.
    """
    data = coalesce("data", lit(b""))
    return _with_repeat_spans(
        docs.select("doc_id", "text"), min_bytes, max_bucket_size, passage_words
    ).select(
        "row.doc_id",
        octet_length(data).cast("long").alias("n_bytes"),
        "spans",
        replace_spans(data, col("spans")).alias("kept"),
        *([] if passage_words is None else ["passages"]),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int = 0,
    max_bucket_size: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Replace each repeated span (see `mark_repeats`) of at least `min_words` words with a newline.

    Characters are never split. Rows reduced to whitespace are dropped; rows without repeats are unchanged.
    """

    def get_removable_spans(data: Column) -> Column:
        def count_words(s: Column) -> Column:
            return regexp_count(
                slice_bytes(data, s["start"], s["end"]).cast("string"), lit(r"\S+")
            )

        return F.filter(
            align_to_char_boundaries(data, col("spans")),
            lambda s: count_words(s) >= min_words,
        )

    with_spans = _with_repeat_spans(docs, min_bytes, max_bucket_size).withColumn(
        "spans", once(let(col("data"), get_removable_spans))
    )
    cleaned = with_spans.withColumn(
        "text", once(replace_spans(col("data"), col("spans"), "\n").cast("string"))
    )
    filtered = cleaned.filter((size("spans") == 0) | col("text").rlike(r"\S"))
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
