"""Split a batch of texts into dictionary-encoded words so that each distinct word is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from string import ascii_letters

import numpy as np
import pyarrow as pa

from landfall.llm.batches import sizes_to_offsets, concat_bytes

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Cache limits: the maximum number of entries and the maximum word length in bytes.
CACHED_WORDS = 690_000
LONGEST_CACHED_WORD = 64
_STALE_SHARE = 0.8


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened into one sequence."""

    spellings: pa.Array  # distinct words, as UTF-8 bytes
    codes: np.ndarray  # index of each word in `spellings`
    bounds: np.ndarray  # text i spans words bounds[i] to bounds[i + 1], exclusive
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    text_starts: np.ndarray  # byte offset of each text in the concatenated texts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary(self) -> list[bytes]:
        return self.spellings.to_numpy(zero_copy_only=False).tolist()

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def _byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array,
    separators: bytes = WHITE_SPACE,
    lower_case: bool = True,
    marks: bytes = b"",
) -> Words:
    """Split texts into words on runs of ASCII `separators`. Lowercasing applies only to A-Z.

    Any byte in `marks` that follows an ASCII letter starts a new word.
    """
    data, text_offsets = concat_bytes(texts)
    in_word = ~_byte_membership_mask(data, separators)
    is_continuation = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=is_continuation[1:-1])
    is_continuation[text_offsets] = False
    if marks:
        mark_offsets = np.flatnonzero(_byte_membership_mask(data, marks))
        preceding_bytes = np.frombuffer(data, np.uint8)[mark_offsets - 1].tobytes()
        is_continuation[
            mark_offsets[_byte_membership_mask(preceding_bytes, ascii_letters.encode())]
        ] = False
    starts = np.flatnonzero(in_word > is_continuation[:-1])
    sizes = np.flatnonzero(in_word > is_continuation[1:]) + 1 - starts

    word_bytes = data.translate(
        bytes(range(256)).lower() if lower_case else None, separators
    )
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_offsets)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        text_offsets[:-1],
    )


class WordCache:
    """A bounded cache for the per-word results of a batch function.

    The function is passed on each call. Storing a bound method of the cache's owner would create a reference
    cycle, keeping the cache alive in the Python worker long after the job has finished.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}

    def __call__(
        self, words: list[bytes], compute: Callable[[list[bytes]], list]
    ) -> list:
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        new_words = [words[i] for i in miss_indices]
        new_values = compute(new_words) if miss_indices else []
        for i, value in zip(miss_indices, new_values):
            values[i] = value
        # Frequent words appear early, so only clear a full cache when a high miss rate signals a vocabulary shift.
        if len(self._known) >= CACHED_WORDS and len(miss_indices) > _STALE_SHARE * len(
            words
        ):
            self._known.clear()
        cacheable = (
            entry
            for entry in zip(new_words, new_values)
            if len(entry[0]) <= LONGEST_CACHED_WORD
        )
        self._known.update(islice(cacheable, CACHED_WORDS - len(self._known)))
        return values
