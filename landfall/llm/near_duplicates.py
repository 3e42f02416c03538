"""Near-duplicate clustering by the Jaccard similarity of shingle sets, using a grouped prefix-filter join.

All sets are sorted in one global order, rarest shingles first. Two sets can only meet the threshold if their short
prefixes share a shingle. Documents with the same prefix and size pass or fail every filter together, so they are
collapsed into one group. Pairs of groups are filtered first, then expanded to member pairs and verified.

A large cluster would make the join quadratic, so it runs in two passes. The first compares each group only with
its most likely match, which already connects nearly all of a cluster. The second is exhaustive, but only compares
documents that are not yet connected. No edge that could change a cluster is skipped. `jaccard_join` runs only the
exhaustive pass, for callers that need the matching pairs themselves.

Every row is treated as a separate document, so ids may be null or non-unique and a repeated row is a duplicate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from landfall.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    set_default_batch_size,
    broadcast_by_value,
)
from landfall.llm.columns import document_key, packed
from landfall.llm.lookups import bloom_filter_join
from landfall.llm.shingles import compute_shingle_sets
from landfall.llm.totals import sum_partition_vectors
from landfall.operators.components import connected_components
from landfall.operators.joins import enrich, keep_allowed, skew_safe_join
from landfall.runtime.scratch import Materializer, materialize, workspace


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Shingle frequencies are counted across all documents in 2 ** `counter_bits` hash buckets. They only determine
    the sort order within sets, so more buckets reduce the number of candidates without changing the result.
    """

    words: int = 5
    threshold: float = 0.8
    counter_bits: int = 22

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def prefix_sizes(self, sizes: list[int]) -> list[int]:
        ratio = self._ratio
        return [size - math.ceil(ratio * size) + 1 for size in sizes]

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check, in exact integer arithmetic, whether two sets sharing `overlap` shingles meet the threshold."""
        return self._ratio.denominator * overlap >= self._ratio.numerator * (
            size + other_size - overlap
        )

    def counter_of(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(64 - self.counter_bits)).view(np.int64)


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join, with identical shingle sets collapsed into a single `set_id`."""

    pairs: DataFrame  # set_id, doc_id (the smallest with that set), other_set_id, other_doc_id, jaccard
    documents: DataFrame  # doc_id, set_id, n_shingles, n_links


def _count_shingle_frequencies(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    n_counters = 1 << similarity.counter_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(n_counters, np.float32)
        for chunk in iter_chunks(batches):
            shingles = np.concatenate(
                compute_shingle_sets(chunk["text"], similarity.words)
            )
            np.add.at(counters, similarity.counter_of(shingles), np.float32(1))
        return counters

    return sum_partition_vectors(
        texts.select("text"), count_partition, n_counters, np.float32
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the shingle set's `size`, `digest` and `prefix` per `key`, plus a `group_digest` of size and prefix.

    `typicality` is the mean frequency of the prefix shingles. It is highest for the text that others are variants of.
    """
    frequencies = broadcast_by_value(
        texts.sparkSession, _count_shingle_frequencies(texts, similarity)
    )

    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], similarity.words)
            sizes, prefixes, typicality = list(map(len, shingle_sets)), [], []
            for shingles, prefix_size in zip(
                shingle_sets, similarity.prefix_sizes(sizes)
            ):
                counts = frequencies.value[similarity.counter_of(shingles)]
                prefix_indices = np.argsort(counts, kind="stable")[:prefix_size]
                prefixes.append(shingles[prefix_indices].view(np.int64))
                typicality.append(float(counts[prefix_indices].sum()) / prefix_size)
            columns = {
                "key": chunk["key"],
                "size": pa.array(sizes, pa.int64()),
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "group_digest": [
                    xxh3_128_digest(prefix, seed=size)
                    for prefix, size in zip(prefixes, sizes)
                ],
                "typicality": typicality,
                "prefix": pa.ListArray.from_arrays(
                    sizes_to_offsets(list(map(len, prefixes))), np.concatenate(prefixes)
                ),
            }
            yield pa.record_batch(columns)

    schema = "size bigint, digest binary, group_digest binary, typicality double, prefix array<bigint>"
    return texts.mapInArrow(
        compute_partition_signatures,
        f"key {texts.schema['key'].dataType.simpleString()}, {schema}",
    )


def _set_id() -> Column:
    return when(col("size") > 0, lower(F.hex("digest"))).alias("set_id")


def _add_other_prefix(df: DataFrame, *keep: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in keep}
    )


def _overlaps(pairs: DataFrame, width: int) -> DataFrame:
    """Replace `text` and `other_text` with `overlap`, the exact number of shingles they share."""

    def compute_partition_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(iter_chunks(batches), "other_text"):
            texts = pa.concat_arrays(
                [chunk["text"], chunk["other_text"]]
            ).dictionary_encode()
            shingle_sets = compute_shingle_sets(texts.dictionary, width)
            indices = texts.indices.to_numpy().reshape(2, -1).tolist()
            overlaps = [
                len(
                    np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
                )
                for i, j in zip(*indices)
            ]
            yield chunk.drop_columns(["text", "other_text"]).append_column(
                "overlap", pa.array(overlaps, pa.int64())
            )

    return pairs.mapInArrow(
        compute_partition_overlaps,
        f"{pairs.drop('text', 'other_text').schema.toDDL()}, overlap bigint",
    )


class _PrefixJoin:
    """Intermediate tables of a prefix-filter join. Each `member` is a distinct shingle set within one `group`."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, store: Materializer
    ) -> None:
        set_default_batch_size(docs.sparkSession)
        self.similarity, self.store = similarity, store
        self.texts = docs.select(document_key().alias("key"), "text")
        self.signatures = store(_compute_signatures(self.texts, similarity))
        non_empty = self.signatures.filter("size > 0")
        first_values = (
            first(name).alias(name)
            for name in ("digest", "size", "typicality", "prefix")
        )
        groups = non_empty.groupBy("group_digest").agg(*first_values)
        self.groups = store(groups.withColumn("group", monotonically_increasing_id()))

        # A group's representative (`head`) uses the group id as its member id. Other members get negative ids.
        representatives = self.groups.select(
            "group_digest", "group", "size", col("digest").alias("head")
        )
        distinct_sets = non_empty.groupBy("group_digest", "digest").agg(
            F.min("key").alias("key"), F.min("key.doc_id").alias("id")
        )
        member_id = expr("IF(digest = head, group, -1 - monotonically_increasing_id())")
        members = skew_safe_join(distinct_sets, representatives, ["group_digest"])
        self.members = store(
            members.select(
                "digest", "key", "id", "group", "size", member_id.alias("member")
            )
        )
        self.postings = store(self._shared_postings())

    def _shared_postings(self) -> DataFrame:
        """Build an inverted index of the prefix shingles that occur in more than one group.

        `leader` is the group with the highest `typicality` for the shingle. `rest` counts the shingles from this
        position onward, which is an upper bound on the overlap if this is the first shared shingle.
        """
        postings = self.groups.select(
            "group",
            "size",
            "typicality",
            posexplode("prefix").alias("place", "shingle"),
        )
        leader = max_by("group", "typicality").alias("leader")
        leaders = postings.groupBy("shingle").agg(count("*").alias("n"), leader)
        postings = postings.selectExpr(
            "shingle", "group", "size", "size - place AS rest"
        )
        return skew_safe_join(postings, leaders.filter("n > 1").drop("n"), ["shingle"])

    def _filter_groups(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs of `group` and `other_group` whose prefixes overlap enough to possibly meet the threshold.

        One prefix ends first in the global order, so its shingles cannot occur beyond the other set's prefix.
        """
        prefixes = self.groups.select("group", "size", "prefix")
        joined = skew_safe_join(
            skew_safe_join(pairs, prefixes, ["group"]),
            _add_other_prefix(prefixes),
            ["other_group"],
        )
        max_suffix_size = greatest(
            col("size") - F.size("prefix"), col("other_size") - F.size("other_prefix")
        )
        max_overlap = least(
            F.size(array_intersect("prefix", "other_prefix")) + max_suffix_size,
            "size",
            "other_size",
        )
        return joined.filter(
            self.similarity.is_reached(max_overlap, col("size"), col("other_size"))
        ).select(pairs.columns)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs of `member` and `other_member` that meet the threshold, as edges.

        Texts are shuffled instead of shingle sets because they are smaller.
        """
        pairs = self.store(pairs.select("member", "other_member"))
        member_ids = pairs.select(explode(array(*pairs.columns)).alias("member"))
        candidates = self.store(
            keep_allowed(self.members, member_ids, ["member"]).select(
                "key", "member", "size"
            )
        )
        texts = self.store(
            bloom_filter_join(self.texts, candidates, "key")
            .drop("key")
            .dropDuplicates(["member"])
        )
        text_pairs = skew_safe_join(
            skew_safe_join(pairs, texts, ["member"]),
            _add_other_prefix(texts),
            ["other_member"],
        )
        meets_threshold = self.similarity.is_reached(
            col("overlap"), col("size"), col("other_size")
        )
        links = _overlaps(text_pairs, self.similarity.words).filter(meets_threshold)
        jaccard = "overlap / (size + other_size - overlap) AS jaccard"
        return self.store(
            links.selectExpr("member AS source", "other_member AS target", jaccard)
        )

    def _likeliest_pairs(self) -> DataFrame:
        """Pair each member with its group's representative, and each representative with its most frequent leader."""
        leader_counts = (
            self.postings.filter("group <> leader").groupBy("group", "leader").count()
        )
        leader_pairs = leader_counts.groupBy("group").agg(
            max_by("leader", "count").alias("other_group")
        )
        intra_group_pairs = self.members.filter("member <> group").select(
            "member", "group"
        )
        return intra_group_pairs.union(self._filter_groups(leader_pairs)).toDF(
            "member", "other_member"
        )

    def _open_group_pairs(self, labels: DataFrame) -> DataFrame:
        """Return the pairs of groups that differ in `label`, share a prefix shingle and pass the positional filter.

        For each shingle, only groups outside the most common label probe the index, so pairs within a large
        cluster are never generated.
        """
        postings = self.store(
            skew_safe_join(self.postings.drop("leader"), labels, ["group"])
        )
        label_counts = postings.groupBy("shingle", "label").count().groupBy("shingle")
        top_labels = (
            label_counts.agg(
                count("*").alias("n"), max_by("label", "count").alias("main")
            )
            .filter("n > 1")
            .drop("n")
        )
        mixed_postings = self.store(skew_safe_join(postings, top_labels, ["shingle"]))

        candidates = skew_safe_join(
            mixed_postings.filter("label <> main"),
            _add_other_prefix(mixed_postings, "shingle"),
            ["shingle"],
        )
        is_canonical_pair = expr("other_label = main OR other_label > label")
        positional_filter = self.similarity.is_reached(
            least("rest", "other_rest"), col("size"), col("other_size")
        )
        ordered_pair = [
            "least(group, other_group) AS group",
            "greatest(group, other_group) AS other_group",
        ]
        return (
            candidates.filter(is_canonical_pair & positional_filter)
            .selectExpr(*ordered_pair)
            .distinct()
        )

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Return all member pairs that pass the filters and are not yet in the same component."""
        group_components = self.store(members.select("group", "component").distinct())
        group_stats = group_components.groupBy("group").agg(
            count("*").alias("n"), F.min("component").alias("component")
        )
        # The `mixed` flag gives a unique label to each group that spans multiple components.
        label = expr(
            "struct(n > 1 AS mixed, if(n > 1, group, component) AS number) AS label"
        )
        inter_group_pairs = self._filter_groups(
            self._open_group_pairs(group_stats.select("group", label))
        )
        group_pairs = inter_group_pairs.union(
            group_stats.filter("n > 1").select("group", "group")
        )

        pairs = skew_safe_join(
            skew_safe_join(group_pairs, group_components, ["group"]),
            _add_other_prefix(group_components),
            ["other_group"],
        )
        pairs = pairs.filter(
            "if(group = other_group, component < other_component, component <> other_component)"
        )
        members = members.select("group", "component", "member")
        pairs = skew_safe_join(pairs, members, ["group", "component"])
        return skew_safe_join(
            pairs, _add_other_prefix(members), ["other_group", "other_component"]
        )

    def _connect(self, links: DataFrame) -> DataFrame:
        with_components = enrich(
            self.members,
            connected_components(links).toDF("member", "component"),
            ["member"],
        )
        return self.store(
            with_components.withColumn("component", coalesce("component", "member"))
        )

    def classes(self) -> DataFrame:
        """Return each row's `key` and `size`, with its cluster's smallest id (`class_id`) and key (`keeper`)."""
        links = self._verify(self._likeliest_pairs())
        members = self._connect(links)
        additional_links = self._verify(self._open_pairs(members))
        if not additional_links.isEmpty():
            members = self._connect(links.union(additional_links))
        clusters = members.groupBy("component").agg(
            F.min("id").alias("class_id"), F.min("key").alias("keeper")
        )
        set_clusters = skew_safe_join(members, clusters, ["component"]).select(
            "digest", "class_id", "keeper"
        )
        return enrich(
            self.signatures.select("key", "size", "digest"), set_clusters, ["digest"]
        ).drop("digest")

    def all_links(self) -> DataFrame:
        """Return every matching pair of distinct sets, with the smaller `set_id` first."""
        links = self._verify(
            self._open_pairs(self.members.withColumn("component", col("member")))
        )
        vertices = self.members.select(
            "member", struct(_set_id(), col("id").alias("doc_id"))
        )
        links = skew_safe_join(links, vertices.toDF("source", "one"), ["source"])
        links = skew_safe_join(links, vertices.toDF("target", "other"), ["target"])
        ordered = links.selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high", "jaccard"
        )
        return ordered.selectExpr(
            "low.*",
            "high.set_id AS other_set_id",
            "high.doc_id AS other_doc_id",
            "jaccard",
        )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct shingle sets, and count how many other rows each row matches.

    Identical sets are counted rather than paired, but n mutually similar variants still produce n * (n - 1) / 2
    pairs. Prefer `near_duplicate_classes` if only clusters are needed. A text that is null or has no words gets a
    null `set_id` and no matches.
    """
    with workspace(docs.sparkSession) as store:
        prefix_join = _PrefixJoin(docs, similarity, store)
        pairs = materialize(prefix_join.all_links())
        rows = prefix_join.signatures.select(
            "key.doc_id", _set_id(), col("size").alias("n_shingles")
        )
        set_counts = rows.dropna(subset="set_id").groupBy("set_id").count()
        symmetric_pairs = pairs.selectExpr(
            "stack(2, set_id, other_set_id, other_set_id, set_id) AS (own, set_id)"
        )
        near_duplicate_counts = skew_safe_join(
            symmetric_pairs, set_counts, ["set_id"]
        ).select("own", "count")
        match_counts = set_counts.selectExpr("set_id", "count - 1 AS count").union(
            near_duplicate_counts
        )
        totals = match_counts.groupBy("set_id").agg(F.sum("count").alias("n_links"))
        with_counts = enrich(rows, totals, ["set_id"]).fillna({"n_links": 0})
        return SimilarityJoinResult(
            pairs, materialize(with_counts.select(*rows.columns, "n_links"))
        )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A text that is null or has no words has no shingles and matches nothing, not even another such text.
    """
    with workspace(docs.sparkSession) as store:
        clusters = _PrefixJoin(docs, similarity, store).classes()
        columns = [
            "key.doc_id",
            "size AS n_shingles",
            "coalesce(class_id, key.doc_id) AS component_id",
        ]
        return materialize(clusters.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id (nulls first) per cluster and all rows without words."""
    with workspace(docs.sparkSession) as store:
        rows = _PrefixJoin(docs, similarity, store).classes().filter("size > 0")
        key_counts = rows.groupBy("key", expr("key = keeper AS stays")).count()
        duplicate_keys = materialize(
            key_counts.filter("count > 1 OR NOT stays").select("key", "stays")
        )
    keyed = packed(docs).withColumn("key", document_key("row.doc_id", "row.text"))
    deduplicated = bloom_filter_join(
        keyed, duplicate_keys.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        bloom_filter_join(keyed, duplicate_keys, "key", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )
