"""Encode texts as token IDs using a tokenizer file from the `tokenizers` library."""

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landfall.llm.batches import sizes_to_offsets, concat_bytes
from landfall.llm.words import WordCache, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORDS_PER_CALL = 512

_PUNCTUATION_MARKS = ".,"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_SPACING_PROBE = " One  two's\t3.5\r\n\nfour, \v\ffive.six... a,b "


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder of the tokenizers"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes full texts without special tokens and appends `end_id` to each.

    A tokenizer that drops whitespace and splits on punctuation encodes each word independently of its context.
    In that case each distinct word is encoded once and cached, which is several times faster. A probe string
    detects this on first use; other tokenizers fall back to encoding the full texts.

    The tokenizer is built lazily from the file's contents, so the process that serializes an encoder never builds it.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_bytes()
        self._end_id = end_id
        self._cache = WordCache()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if self._by_word:
            data, offsets = self._encode_by_word(texts)
        else:
            data, offsets = concat_bytes(
                pa.array([self._encode_text(text or "") for text in texts.to_pylist()])
            )
        ids = np.frombuffer(data, np.int32)
        offsets = offsets // ids.itemsize
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _SPACING_PROBE + _LATIN_LETTERS
        return (
            not any(
                content.isalpha() or re.search(rf"[\s{_PUNCTUATION_MARKS}]", content)
                for content in added_tokens
            )
            and b"".join(map(self._encode_text, probe.split()))
            == self._encode_text(probe)
            and self._encode_by_word(pa.array([probe]))[0] == self._encode_text(probe)
        )

    @cached_property
    def _letters(self) -> dict[int, str]:
        """Translation table from each Latin letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(letter: str) -> str:
            letter = normalizer.normalize_str(letter) if normalizer else letter
            return (
                "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
                if pre_tokenizer
                else letter
            )

        return {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}

    def _encode_text(self, text: str) -> bytes:
        return np.int32(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        words = split_words(texts, lower_case=False, marks=_PUNCTUATION_MARKS.encode())
        encoded = pa.array(
            self._cache(words.vocabulary(), self._encode_words), pa.large_binary()
        )
        data, offsets = concat_bytes(encoded.take(words.codes))
        return data, offsets[words.bounds]

    def _encode_words(self, raw_words: list[bytes]) -> list[bytes]:
        """Encode each word. Words with only Latin letters go directly to the model, skipping the slowest steps."""
        words = list(map(bytes.decode, raw_words))
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        latin_matches = list(map(re.compile(f"[{_LATIN_LETTERS}]+").fullmatch, words))
        fallback = self._encode_together(
            [word for word, is_latin in zip(words, latin_matches) if not is_latin]
        )
        return [
            (
                array(
                    "i", map(get_id, tokenize(word.translate(self._letters)))
                ).tobytes()
                if is_latin
                else next(fallback)
            )
            for word, is_latin in zip(words, latin_matches)
        ]

    def _encode_together(self, words: list[str]) -> Iterator[bytes]:
        """Yield each word's token IDs. Encoding a batch as one joined string costs half as much as a list."""
        for batch in batched(words, WORDS_PER_CALL):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids, token_ends = np.int32(encoding.ids), [
                end for _, end in encoding.offsets
            ]
            word_offsets = np.searchsorted(
                token_ends, sizes_to_offsets([len(word) + 1 for word in batch])
            )
            yield from (
                ids[start:end].tobytes()
                for start, end in pairwise(word_offsets.tolist())
            )


def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
    """Return the unsigned CRC-32 of each list of token IDs, serialized as little-endian 32-bit integers."""
    ids = id_lists.flatten().to_numpy().astype("<u4")
    offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
