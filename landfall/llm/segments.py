"""Minimizer-based segmentation, which puts all copies of a byte window in segments with the same key.

Each window has an anchor (its minimizer): the position among its first `spread` whose following bytes have the lowest
hash. The anchor and the key starting there are inside the window, so identical windows share both. Adjacent windows
usually have the same anchor, and each run of such windows forms one segment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from landfall.llm.batches import concat_bytes

SEGMENT_COLUMNS = "start int, size int, lead int, bucket bigint, digest bigint"

_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
# Number of windows processed at a time when selecting anchors, sized to keep the working set in the CPU cache.
_BLOCK_SIZE = 1 << 15


@dataclass(frozen=True)
class Cut:
    """Segmentation parameters: windows of `window` bytes, each anchored within its first `spread` positions."""

    window: int
    spread: int

    @classmethod
    def coarsest(cls, window: int) -> "Cut":
        """Return parameters that give few segments, using quarter-window keys that still rarely collide by chance."""
        if window < _HASHED_BYTES:
            raise ValueError(f"repeats must have at least {_HASHED_BYTES} bytes")
        return cls(window, window - max(window // 4, _HASHED_BYTES) + 1)

    def finer(self) -> "Cut":
        """Return parameters for shorter segments with longer keys. At a spread of 1, the key is the whole segment."""
        return Cut(self.window, max(1, self.spread // 16))

    @property
    def key_bytes(self) -> int:
        return self.window - self.spread + 1


def _find_anchors(data: bytes, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the anchor changes, and the offsets of the new anchors."""
    padded = data + bytes(spread + _HASHED_BYTES)
    windows = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for block_start in range(0, len(data), _BLOCK_SIZE):
        count = min(_BLOCK_SIZE, len(data) - block_start) + spread - 1
        hashes = (
            np.ndarray(count, "<u8", padded, block_start, strides=1) * _HASH_MULTIPLIER
        )
        minimizers = hashes & _HIGH_32_BITS_MASK | np.arange(count, dtype=np.uint64)
        covered = 1
        while step := min(covered, spread - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        changes = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        windows.append(block_start + changes)
        anchors.append(
            block_start + (minimizers[changes] & ~_HIGH_32_BITS_MASK).astype(np.int64)
        )
    windows = np.concatenate(windows)
    anchors = np.concatenate(anchors)
    is_new_anchor = np.diff(anchors, prepend=-1) != 0
    return windows[is_new_anchor], anchors[is_new_anchor]


def split_into_segments(
    texts: pa.Array, cut: Cut
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into segments and return each segment's source text index and `SEGMENT_COLUMNS`.

    `lead` is the number of bytes before the anchor, `bucket` is the key's hash, and `digest` is the segment's hash.
    """
    data, bounds = concat_bytes(texts)
    anchor_changes, anchors = _find_anchors(data, cut.spread)
    window_ends = np.maximum(bounds[1:] - cut.window + 1, bounds[:-1])
    edges = np.unique(np.concatenate([anchor_changes, bounds, window_ends]))
    text_idx = np.searchsorted(bounds, edges[:-1], side="right") - 1
    in_bounds = edges[:-1] < window_ends[text_idx]
    text_idx = text_idx[in_bounds]
    seg_starts = edges[:-1][in_bounds]
    seg_ends = edges[1:][in_bounds] + cut.window - 1
    seg_anchors = anchors[np.searchsorted(anchor_changes, seg_starts, side="right") - 1]

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = [
            xxh3_64_intdigest(data[start:stop])
            for start, stop in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    return text_idx, {
        "start": np.int32(seg_starts - bounds[text_idx]),
        "size": np.int32(seg_ends - seg_starts),
        "lead": np.int32(seg_anchors - seg_starts),
        "bucket": hash_ranges(seg_anchors, seg_anchors + cut.key_bytes),
        "digest": hash_ranges(seg_starts, seg_ends),
    }
