"""Build the enhanced suffix array of a task's segments and scan it for maximal repeats.

Segments are aligned at their anchors. Suffixes that share a full window start at the same distance before the
anchor, so the array is split into one layer per distance. Only the anchor layer needs a comparison sort.
Each subsequent layer is induced from the previous one by a stable sort on a single byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from landfall.llm.segments import Cut

_NO_BYTE = -1


class Layer(NamedTuple):
    """The suffixes that start `distance` bytes before their anchor, in sorted order."""

    distance: int
    segments: np.ndarray  # segment index of each suffix
    common: (
        np.ndarray
    )  # length of the longest common prefix (LCP) with the previous suffix
    left: np.ndarray  # preceding byte, or _NO_BYTE at the start of a segment


def layers(segments: list[bytes], leads: np.ndarray, cut: Cut) -> Iterator[Layer]:
    """Yield the suffix array layers, moving left from the anchor. `leads` holds each segment's anchor offset."""
    width = cut.spread + cut.window
    aligned = [
        (bytes(cut.spread - lead) + data).ljust(width, b"\0")
        for data, lead in zip(segments, leads.tolist())
    ]
    byte_matrix = np.frombuffer(b"".join(aligned), np.uint8).reshape(-1, width)
    suffixes = [data[lead:] for data, lead in zip(segments, leads.tolist())]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)

    sizes = np.fromiter(map(len, suffixes), np.int64, len(suffixes))[order]
    mismatches = (
        byte_matrix[order[1:], cut.spread :] != byte_matrix[order[:-1], cut.spread :]
    )
    match_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), cut.window
    )
    lcp = np.append(0, np.minimum(match_lengths, np.minimum(sizes[1:], sizes[:-1])))
    # Suffixes with different keys are never compared again, so later sorts only reorder within a key group.
    key_groups = np.cumsum(lcp < cut.key_bytes) * 256
    del aligned, suffixes, mismatches

    for distance in range(cut.spread):
        has_left = leads[order] > distance
        left = np.where(
            has_left,
            byte_matrix[order, cut.spread - distance - 1].astype(np.int16),
            _NO_BYTE,
        )
        yield Layer(distance, order, lcp, left)

        extended = np.flatnonzero(has_left)
        if len(extended) < 2:
            return
        sort_keys = key_groups + left
        extended = extended[np.argsort(sort_keys[extended], kind="stable")]
        min_lcp = np.minimum.reduceat(np.append(lcp, 0), extended + 1)[:-1]
        lcp = np.append(0, np.where(np.diff(sort_keys[extended]) == 0, min_lcp + 1, 0))
        order = order[extended]
        key_groups = key_groups[extended]


def _iter_lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield LCP intervals as (length, first suffix, last suffix), children before their parents."""
    stack = [(0, 0)]
    for last, length in enumerate([*lcp[1:], 0]):
        first = last
        while stack[-1][0] > length:
            interval_lcp, first = stack.pop()
            yield interval_lcp, first, last
        if stack[-1][0] < length:
            stack.append((length, first))


def find_maximal_repeats(layer: Layer, min_length: int) -> list[tuple[int, int, int]]:
    """Return a layer's maximal repeats as (length, first, end), each after the longer repeats nested in its interval.

    The suffixes in [first, end) are all the occurrences of the repeat. An LCP interval is always right-maximal;
    it is also left-maximal if the preceding bytes are not all equal.
    """
    lcp = np.where(layer.common >= min_length, layer.common, 0)
    is_left_diverse = (lcp > 0) & (
        (layer.left != np.roll(layer.left, 1)) | (layer.left == _NO_BYTE)
    )
    # Skip LCP interval trees with no left-diverse adjacent suffixes, since they contain no maximal repeats.
    tree_ids = np.cumsum(lcp == 0)
    candidates = np.flatnonzero(np.bincount(tree_ids, is_left_diverse)[tree_ids])
    positions = candidates.tolist()
    diverse_counts = np.cumsum(is_left_diverse[candidates]).tolist()
    return [
        (length, positions[first], positions[last] + 1)
        for length, first, last in _iter_lcp_intervals(lcp[candidates].tolist())
        if diverse_counts[last] > diverse_counts[first]
    ]
