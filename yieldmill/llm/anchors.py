"""Content-defined anchors (minimizers) for grouping identical windows of text.

A window's anchor is the minimum hash of its fixed-length substrings. It depends only on the
window's bytes, so identical windows have the same anchor regardless of position. Adjacent
windows usually share an anchor, so a text has far fewer runs than windows.
"""

from typing import NamedTuple

import numpy as np

from yieldmill.llm.batches import run_starts

MAX_RUN_WINDOWS = 256

_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, as parallel arrays."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(texts: list[bytes], window: int, anchor_bytes: int) -> AnchorRuns:
    """Group all windows of ``window`` bytes into runs that share an anchor.

    ``text`` is an index into ``texts``. ``occurrences`` counts the anchor's substring in the run,
    and exceeds one only in periodic text. A window can have a duplicate only if its anchor occurs
    at least twice across all runs.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(lengths) - lengths
    limits = offsets + np.maximum(lengths - window + 1, 0)
    buffer = np.frombuffer(b"".join([*texts, bytes(window)]), np.uint8)
    is_boundary = np.zeros(len(buffer) - window + 1, bool)
    is_boundary[offsets] = is_boundary[limits] = True

    starts, anchors = [], []
    for batch_start in range(0, len(is_boundary), _WINDOW_BATCH_SIZE):
        begin = max(batch_start - 1, 0)
        end = batch_start + _WINDOW_BATCH_SIZE
        hashes = _hash_substrings(buffer[begin : end + window - 1], anchor_bytes)
        minima = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_new = (
            run_starts(minima)
            | (minima == hashes[-len(minima) :])
            | is_boundary[begin:end]
        )
        is_new[: batch_start - begin] = False
        starts.append(begin + np.flatnonzero(is_new))
        anchors.append(minima[is_new])

    start = np.concatenate(starts)
    anchor = np.concatenate(anchors).view(np.int64)
    window_counts = np.diff(start, append=len(is_boundary))
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    is_valid = start < limits[text_idx]
    text_idx = text_idx[is_valid]
    anchor = anchor[is_valid]
    window_counts = window_counts[is_valid]
    start = start[is_valid] - offsets[text_idx]
    run_offsets = np.flatnonzero(
        run_starts(text_idx) | run_starts(anchor) | run_starts(start // MAX_RUN_WINDOWS)
    )
    return AnchorRuns(
        text_idx[run_offsets],
        start[run_offsets].astype(np.int32),
        np.add.reduceat(window_counts, run_offsets).astype(np.int32),
        anchor[run_offsets],
        np.diff(run_offsets, append=len(text_idx)).astype(np.int32),
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining the hashes of two shorter ones."""
    hashes, span = data.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(2 * span + 1)
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
