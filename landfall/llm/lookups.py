"""Bloom filter joins that avoid shuffling most of a corpus when few of its documents match a lookup table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, getbit

from landfall.operators.joins import skew_safe_join

BITS_PER_KEY = 32
# Cap the bitmap at 16 MB. Beyond that, more keys raise the false positive rate and more rows are shuffled.
MAX_BITS = 1 << 27
# Spark builds bitmaps in chunks of this many bits.
_BITS_PER_CHUNK = 1 << 15


def bloom_might_contain(lookup: DataFrame, key: str) -> Column:
    """Return a predicate on column `key` that is true for every key in `lookup`, with about 3% false positives."""
    n_chunks = min(
        lookup.count() * BITS_PER_KEY // _BITS_PER_CHUNK + 1,
        MAX_BITS // _BITS_PER_CHUNK,
    )
    bit_index = f"pmod(xxhash64({key}), {n_chunks * _BITS_PER_CHUNK})"
    bitmap = np.zeros((n_chunks, _BITS_PER_CHUNK // 64), "<i8")
    by_chunk = lookup.groupBy(expr(f"{bit_index} DIV {_BITS_PER_CHUNK}"))
    for chunk_index, chunk in by_chunk.agg(
        expr(f"bitmap_construct_agg({bit_index} % {_BITS_PER_CHUNK})")
    ).collect():
        bitmap[chunk_index] = np.frombuffer(chunk, "<i8")
    bitmap_words = lookup.sparkSession.createDataFrame(
        pa.table({"words": [bitmap.ravel()]})
    ).scalar()
    return (
        getbit(
            get(bitmap_words, expr(f"int({bit_index} DIV 64)")),
            expr(f"int({bit_index} % 64)"),
        )
        == 1
    )


def bloom_filter_join(
    corpus: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `corpus` to a materialized `lookup` table on `key`; `how` is inner, left, left_semi or left_anti."""
    might_match = bloom_might_contain(lookup, key)
    joined = skew_safe_join(corpus.filter(might_match), lookup, [key], how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(corpus.filter(~might_match), allowMissingColumns=True)
