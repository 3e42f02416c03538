"""Brute-force reference implementations of the corpus operators."""

import os
import re
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from landfall.llm.tokens import DEFAULT_TOKENIZER


def words(text: str | None, pattern: bytes = rb"[^ \t-\r]+") -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def find_runs(flags: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def find_repeated_byte_spans(rows: list[tuple], width: int) -> list[tuple]:
    """Return (ID, byte length, spans covered by repeated windows, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        covered = [False] * len(text)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                covered[i : i + width] = [True] * width
        results.append(
            (
                doc_id,
                len(text),
                find_runs(covered),
                bytes(b for b, is_covered in zip(text, covered) if not is_covered),
            )
        )
    return results


def find_repeated_word_spans(
    rows: list[tuple], width: int
) -> list[list[tuple[int, int]]]:
    """Return the word spans covered by repeated n-grams of `width` words for each row."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for text in texts:
        covered = [False] * len(text)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                covered[i : i + width] = [True] * width
        results.append(find_runs(covered))
    return results


def build_shingle_sets(rows: list[tuple], width: int) -> list[frozenset]:
    word_lists = [words(text) for _, text in rows]
    return [
        frozenset(
            tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))
        )
        for w in word_lists
    ]


def find_jaccard_pairs(
    sets: list[frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of sets that meets the threshold, keyed by index pair."""
    pairs = combinations(range(len(sets)), 2)
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a]) + len(sets[b])) for a, b in pairs
    }
    return {
        pair: n / (total - n)
        for pair, (n, total) in sizes.items()
        if n and 100 * n >= threshold_percent * (total - n)
    }


def find_jaccard_clusters(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in its connected component) for each row."""
    shingle_sets = build_shingle_sets(rows, width)
    clusters = [{i} for i in range(len(rows))]
    for a, b in find_jaccard_pairs(shingle_sets, threshold_percent):
        merged = clusters[a] | clusters[b]
        for member in merged:
            clusters[member] = merged
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def find_contamination(
    rows: list[tuple], items: list[tuple], get_window_width
) -> list[tuple]:
    """Return (ID, word count, contaminated word count, matched benchmark item IDs) for each row."""
    pattern = rb"[0-9a-z\x80-\xff]+"
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        item_words = words(text, pattern)
        width = get_window_width(len(item_words))
        for i in range(len(item_words) - width + 1 if item_words else 0):
            item_ids_by_ngram.setdefault(tuple(item_words[i : i + width]), set()).add(
                item_id
            )
    widths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        doc_words = words(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for i in range(len(doc_words) - width + 1):
                if (ngram := tuple(doc_words[i : i + width])) in item_ids_by_ngram:
                    matched_positions.update(range(i, i + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(
    text: str | None, eos_id: int, name: str = DEFAULT_TOKENIZER
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def compute_crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
