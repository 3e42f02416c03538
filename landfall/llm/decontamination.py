"""Detect and remove benchmark passages that have leaked into training texts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A suffix automaton
built from the benchmark items is broadcast and every text is scanned with it, so the corpus is never shuffled.
A match is a leak once it reaches the length threshold or the item coverage threshold. A benchmark that is too
large for one automaton is split into shards. The corpus is then scanned once per shard, and only the leaks are
materialized between scans and joined back to their texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from landfall.llm.batches import map_texts, set_default_batch_size, broadcast_by_value
from landfall.llm.columns import document_key, once, packed
from landfall.llm.lookups import bloom_filter_join
from landfall.llm.spans import SPANS_TYPE, merge_spans, total_length, replace_spans
from landfall.llm.suffix_automaton import ROOT, SuffixAutomaton
from landfall.llm.totals import with_exclusive_prefix_sum
from landfall.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from landfall.operators.reshape import union_by_name
from landfall.runtime.scratch import materialize, workspace

# An automaton uses roughly 100 times as much memory as the text of its items.
SHARD_BYTES = 2 << 20
_FINDINGS_TYPE = f"struct<n_words: bigint, item_ids: array<string>, spans: {SPANS_TYPE}, word_spans: {SPANS_TYPE}>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it spans at least `words` words or at least the fraction `coverage` of an item's words."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be positive, and coverage above 0 and at most 1"
            )

    def window(self, n_item_words: int) -> int:
        return min(self.words, math.ceil(round(self.coverage * n_item_words, 9)))


class _LeakMatcher:
    """A suffix automaton over benchmark items that marks every state containing a minimum-length leak."""

    def __init__(self, items: pa.Table, thresholds: LeakThresholds) -> None:
        words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        sequences = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        windows = [thresholds.window(len(sequence)) for sequence in sequences]
        self._spellings = words.spellings
        self._longest = thresholds.words
        self._shortest = min(filter(None, windows), default=thresholds.words)
        self._automaton = automaton = SuffixAutomaton(sequences)

        self._marks: dict[int, dict[int, set[str]]] = {}
        for item_id, sequence, window in zip(
            items["item_id"].to_pylist(), sequences, windows
        ):
            for state, match_length in automaton.stream(sequence, window):
                if match_length == window:
                    self._marks.setdefault(state, {}).setdefault(window, set()).add(
                        item_id
                    )
        # Map each state to the nearest marked state on its suffix link chain, including itself.
        self._marked = [ROOT] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.longest.__getitem__
        ):
            self._marked[state] = (
                state if state in self._marks else self._marked[automaton.link[state]]
            )

    def _stretches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the runs of in-vocabulary words long enough to contain a leak. Other words reset the automaton."""
        is_known = symbols >= 0
        continues_run = np.concatenate([[False], is_known[:-1] & is_known[1:], [False]])
        continues_run[offsets] = False
        starts = np.flatnonzero(is_known & ~continues_run[: len(is_known)])
        ends = np.flatnonzero(is_known & ~continues_run[1 : len(is_known) + 1]) + 1
        is_long_enough = ends - starts >= self._shortest
        return zip(starts[is_long_enough].tolist(), ends[is_long_enough].tolist())

    def _leaks(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, marked state) for every minimum-length leak, ordered by end position."""
        symbols = (
            pc.index_in(words.spellings, self._spellings)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        for run_start, run_end in self._stretches(symbols, words.bounds):
            matches = self._automaton.stream(
                symbols[run_start:run_end].tolist(), self._longest
            )
            for end, (state, match_length) in enumerate(matches, start=run_start + 1):
                while (state := self._marked[state]) != ROOT:
                    yield from (
                        (end, window, state)
                        for window in self._marks[state]
                        if window <= match_length
                    )
                    state = self._automaton.link[state]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        leaks = np.array(list(self._leaks(words)), np.int64).reshape(-1, 3)
        word_spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        marks_by_text = defaultdict(set)
        for i, (end, window, state) in zip(
            words.text_of(leaks[:, 0] - 1).tolist(), leaks.tolist()
        ):
            merged_spans, start = word_spans[i], end - window
            while merged_spans and merged_spans[-1][1] > start:
                start = min(start, merged_spans.pop()[0])
            merged_spans.append((start, end))
            marks_by_text[i].add((state, window))

        ends = words.starts + pc.binary_length(words.spellings).to_numpy()[words.codes]
        item_ids = [[] for _ in word_spans]
        spans = [[] for _ in word_spans]
        for i, marks in marks_by_text.items():
            item_ids[i] = sorted(
                set().union(*(self._marks[state][window] for state, window in marks))
                - {None}
            )
            byte_offset, word_offset = words.text_starts[i], words.bounds[i]
            spans[i] = [
                (words.starts[start] - byte_offset, ends[end - 1] - byte_offset)
                for start, end in word_spans[i]
            ]
            word_spans[i] = [
                (start - word_offset, end - word_offset) for start, end in word_spans[i]
            ]
        columns = {
            "n_words": words.counts,
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.array(spans, _ARROW_SPANS_TYPE),
            "word_spans": pa.array(word_spans, _ARROW_SPANS_TYPE),
        }
        return pa.record_batch(columns).to_struct_array()


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into shards that exceed `shard_bytes` by at most one item."""
    items = (
        items.select(col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    bucket = pmod(xxhash64("item_id", "text"), lit(total_bytes // shard_bytes))
    offsets_df = materialize(
        with_exclusive_prefix_sum(
            items, "offset", octet_length("text"), bucket, items.columns
        )
    )
    shard_starts = range(0, total_bytes, shard_bytes)
    return [
        offsets_df.filter(col("offset").between(start, start + shard_bytes - 1))
        for start in shard_starts
    ]


def _scan(items: DataFrame, thresholds: LeakThresholds) -> Column:
    matcher = broadcast_by_value(
        items.sparkSession, _LeakMatcher(items.toArrow(), thresholds)
    )
    return once(
        map_texts("row.text", lambda texts: matcher.value(texts), _FINDINGS_TYPE)
    )


def _with_shard_findings(
    shards: list[DataFrame], packed_df: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    """Add an `earlier` array column with the findings of every shard that matched the row."""
    keyed_df = packed_df.withColumn("key", document_key("row.doc_id", "row.text"))
    with workspace(packed_df.sparkSession) as store:
        scans = (
            keyed_df.select("key", _scan(shard, thresholds).alias("new"))
            for shard in shards
        )
        leaks_df = union_by_name(
            [store(scan.filter("size(new.spans) > 0")) for scan in scans]
        )
        findings_df = materialize(
            leaks_df.groupBy("key").agg(collect_set("new").alias("earlier"))
        )
    return bloom_filter_join(keyed_df, findings_df, "key", "left").drop("key")


def _with_findings(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds, shard_bytes: int
) -> DataFrame:
    set_default_batch_size(docs.sparkSession)
    *earlier_shards, last_shard = _split_into_shards(items, shard_bytes)
    packed_df = (
        _with_shard_findings(earlier_shards, packed(docs), thresholds)
        if earlier_shards
        else packed(docs)
    )
    findings_df = packed_df.withColumn("new", _scan(last_shard, thresholds)).select(
        *packed_df.columns, "new.*"
    )

    def concat_findings(name: str) -> Column:
        return concat(name, coalesce(flatten(f"earlier.{name}"), array()))

    if earlier_shards:
        span_cols = {
            name: merge_spans(concat_findings(name)) for name in ("spans", "word_spans")
        }
        findings_df = findings_df.withColumns(
            span_cols | {"item_ids": array_distinct(concat_findings("item_ids"))}
        )
    return findings_df.withColumn("n_hit", total_length(col("word_spans")))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and leaked byte `spans` for every row of `docs`.

    `items` must have `item_id` and `text` columns. Rows are processed independently, so null and duplicate ids
    are allowed. Documents and items whose text is null or has no words never match. An item with a null id
    produces hits but is omitted from `item_ids`. All items that share a leaked passage are listed.
    """
    findings_df = _with_findings(
        docs.select("doc_id", "text"), items, thresholds, shard_bytes
    )
    return findings_df.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        sort_array("item_ids").alias("item_ids"),
        "spans",
    )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_leaked_fraction: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace every leak that `find_leaks` detects in `docs` with a newline.

    A row is dropped if more than `max_leaked_fraction` of its words are leaked. Rows without leaks are unchanged.
    """
    findings_df = _with_findings(docs, items, thresholds, shard_bytes)
    filtered_df = findings_df.filter(
        col("n_hit") <= max_leaked_fraction * col("n_words")
    )
    cleaned_text = replace_spans(
        col("row.text").cast("binary"), col("spans"), "\n"
    ).cast("string")
    return filtered_df.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")
