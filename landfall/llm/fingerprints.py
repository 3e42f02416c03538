"""A homomorphic multiset hash of a text's paragraphs, using only built-in Spark functions.

A paragraph is a non-empty line. Its SHA-256 digest is expanded into a vector of 244 lanes, and a fingerprint is
the sum of these vectors, with each lane taken modulo a power of two. Fingerprints are therefore independent of
paragraph order and can be updated incrementally by adding or subtracting paragraphs, without the full text.

Four 60-bit lanes make accidental collisions negligible, but are not designed to resist adversarial input. The
other 240 lanes hold +1 or -1 for each of those bits, modulo 2^16. Their sums approximately preserve the angle
between two multisets, which `estimate_cosine_similarity` relies on. A null or empty text has a zero fingerprint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    char_length,
    coalesce,
    col,
    concat,
    conv,
    explode,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    lead,
    least,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    substring,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from landfall.llm.columns import select_id_and_text, let
from landfall.llm.totals import long_array, find_range_index, compute_range_boundaries

WIDE_LANES, WIDE_BITS = 4, 60
SIGN_LANES, SIGN_BITS = WIDE_LANES * WIDE_BITS, 16


def _mask_to_lane_width(value: Column, lane: Column) -> Column:
    return value.bitwiseAND(
        when(lane < WIDE_LANES, (1 << WIDE_BITS) - 1).otherwise((1 << SIGN_BITS) - 1)
    )


def _sum_of_words(words: Column) -> Column:
    return aggregate(
        words, lit(0).cast("long"), lambda acc, word: (acc + word) % (1 << WIDE_BITS)
    )


def _sums_of_signs(words: Column) -> Column:
    def sum_signs(bit: Column) -> Column:
        n_ones = aggregate(words, lit(0), lambda acc, word: acc + getbit(word, bit))
        return (
            (n_ones + n_ones - size(words))
            .bitwiseAND((1 << SIGN_BITS) - 1)
            .cast("long")
        )

    return transform(sequence(lit(0), lit(WIDE_BITS - 1)), sum_signs)


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text as an array of longs."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    width = WIDE_BITS // 4

    def split_by_lane(digests: Column) -> Column:
        def extract_words(start: Column) -> Column:
            return transform(
                digests,
                lambda digest: conv(substring(digest, start, width), 16, 10).cast(
                    "long"
                ),
            )

        return transform(
            sequence(lit(1), lit(WIDE_LANES * width), lit(width)), extract_words
        )

    def sum_lanes(words: Column) -> Column:
        return concat(
            transform(words, _sum_of_words), flatten(transform(words, _sums_of_signs))
        )

    return let(
        let(
            transform(paragraphs, lambda paragraph: sha2(paragraph, 256)), split_by_lane
        ),
        sum_lanes,
    )


def _combine_fingerprints(left: Column, right: Column, sign: int) -> Column:
    return transform(
        zip_with(left, right, lambda x, y: x + sign * y), _mask_to_lane_width
    )


def insert(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Add the paragraphs of a text to `base_fingerprint`."""
    return _combine_fingerprints(base_fingerprint, fingerprint(paragraphs), 1)


def delete(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Subtract the paragraphs of a text from `base_fingerprint`."""
    return _combine_fingerprints(base_fingerprint, fingerprint(paragraphs), -1)


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two paragraph multisets from their fingerprints.

    The standard error is about 0.065. Equal fingerprints score exactly 1, and an empty text scores 0 against
    any non-empty text.
    """
    sign_bit = 1 << (SIGN_BITS - 1)

    def decode_sign_lanes(lanes: Column) -> Column:
        return transform(
            F.slice(lanes, WIDE_LANES + 1, SIGN_LANES),
            lambda lane: lane.bitwiseXOR(sign_bit) - sign_bit,
        )

    def dot(u: Column, v: Column) -> Column:
        return aggregate(
            zip_with(u, v, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    def cosine(pair: Column) -> Column:
        return try_divide(
            dot(pair[0], pair[1]), sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        )

    estimate = let(array(decode_sign_lanes(left), decode_sign_lanes(right)), cosine)
    return when(left == right, 1.0).otherwise(
        least(greatest(estimate, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as 1,020 lower-case hexadecimal digits."""

    def format_lane(value: Column, lane: Column) -> Column:
        return lpad(
            F.hex(value),
            when(lane < WIDE_LANES, WIDE_BITS // 4).otherwise(SIGN_BITS // 4),
            lit("0"),
        )

    return lower(array_join(transform(lanes, format_lane), ""))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and hexadecimal `fingerprint` of every row, including duplicates and rows with null ids."""
    return docs.select("doc_id", to_hex(fingerprint(col("text"))).alias("fingerprint"))


def _with_next_document(docs: DataFrame) -> DataFrame:
    """Add each row's fingerprint `lanes`, plus `next_text` and `next_lanes` from the next row in id order.

    Rows are range-partitioned by id so they can be sorted in parallel. Each range also gets a copy of the next
    range's first row, flagged as `guest`, so that `lead` works across partition boundaries.
    """
    docs = select_id_and_text(docs).fillna({"text": ""})
    # Quantiles of very large ids lose precision, but each range must start at an existing id.
    grouped = docs.groupBy(
        find_range_index(col("doc_id"), compute_range_boundaries(docs, "doc_id")).alias(
            "range"
        )
    )
    range_starts = sorted(
        row.first
        for row in grouped.agg(F.min("doc_id").alias("first")).dropna().collect()
    )
    range_idx = find_range_index(col("doc_id"), range_starts)
    is_range_start = get(long_array(range_starts), range_idx - 1) == col("doc_id")
    copy_flags = when(is_range_start, lit([False, True])).otherwise(lit([False]))
    target_range = (
        when(~col("guest"), range_idx)
        .when(range_idx > 1, range_idx - 1)
        .otherwise(len(range_starts))
    )
    ranges_df = (
        docs.withColumn("guest", explode(copy_flags))
        .withColumn("range", target_range)
        .repartition("range")
    )

    window = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    next_cols = {
        f"next_{name}": coalesce(lead(name).over(window), col(name))
        for name in ("text", "lanes")
    }
    return (
        ranges_df.withColumn("lanes", fingerprint(col("text")))
        .withColumns(next_cols)
        .filter("NOT guest")
    )


def splice_with_next(docs: DataFrame, share: float = 0.25) -> DataFrame:
    """Replace the trailing fraction `share` of each text with a prefix of the next, and update its fingerprint.

    Returns `doc_id`, `text`, `edited_text` and the fingerprints `lanes`, `edited_lanes` and `next_lanes`. Only
    the edited paragraphs are rehashed. Rows are ordered by id and then text, wrapping around from the last to
    the first. Rows with null ids form a separate sequence, whose last row is spliced with itself.
    """
    splice_length = floor(char_length("text") * share).cast("int")
    splice_cols = {
        "kept": F.left("text", char_length("text") - splice_length),
        "old_end": F.right("text", splice_length),
        "new_end": F.left("next_text", splice_length),
    }
    partial_paragraph = substring_index("kept", "\n", -1)
    prefix_fingerprint = delete(col("lanes"), concat(partial_paragraph, "old_end"))
    return (
        _with_next_document(docs)
        .withColumns(splice_cols)
        .select(
            "doc_id",
            "text",
            concat("kept", "new_end").alias("edited_text"),
            "lanes",
            insert(prefix_fingerprint, concat(partial_paragraph, "new_end")).alias(
                "edited_lanes"
            ),
            "next_lanes",
        )
    )
