"""Convert texts to sets of word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from landfall.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_size` words.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `shingle_size` words produces
    a single shingle of all its words, and a text with no words produces none.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    # Zero-pad the start of each text so its shingles do not include words from the previous text.
    padded = np.insert(hashes, np.repeat(words.bounds[:-1], shingle_size - 1), 0)
    rolling_hashes = padded.copy()
    for _ in range(shingle_size - 1):
        rolling_hashes[1:] = rolling_hashes[:-1] * _HASH_MULTIPLIER + padded[1:]

    shingle_sets = []
    for pad_start, end in pairwise(
        (words.bounds + np.arange(len(words.bounds)) * (shingle_size - 1)).tolist()
    ):
        first_word = pad_start + shingle_size - 1
        shingles = np.sort(
            rolling_hashes[
                max(first_word, min(first_word + shingle_size - 1, end - 1)) : end
            ]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        shingle_sets.append(
            shingles[np.append(True, ~is_duplicate)] if is_duplicate.any() else shingles
        )
    return shingle_sets
