"""Suffix array and longest common prefix (LCP) construction for a single shard.

Suffixes are sorted by induced sorting, SA-IS (Nong, Zhang and Chan, 2009). The permuted LCP array
is computed from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from yieldmill.llm.batches import run_starts

_EMPTY = -1
_VECTORIZE_THRESHOLD = 24
_WORDS_PER_BATCH = 4096


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small non-negative integers."""
    with_sentinel = np.zeros(len(symbols) + 1, np.int32)
    with_sentinel[:-1] = symbols
    with_sentinel[:-1] += 1
    return _sort_suffixes(with_sentinel)[1:]


def permuted_prefix_lengths(text: bytes, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, by text position."""
    size = len(text)
    predecessor = np.full(size, size, np.int32)
    predecessor[order[1:]] = order[:-1]
    # If the same byte precedes both suffixes, the value is reducible: PLCP[i] = PLCP[i - 1] - 1.
    prev_byte = np.full(size + 1, -1, np.int16)
    prev_byte[1:-1] = np.frombuffer(text, np.uint8)[:-1]
    prev_byte[-1] = -2
    irreducible = np.flatnonzero(prev_byte[:-1] != prev_byte.take(predecessor))
    ends = np.zeros(size, np.int32)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    text: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP of suffix pairs, comparing more 8-byte words per pass as fewer pairs remain."""
    words = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=1).copy()
    lengths = len(text) - np.maximum(left, right)
    pending, offset = np.arange(len(left)), 0
    while len(pending):
        offsets = offset + 8 * np.arange(max(1, _WORDS_PER_BATCH // len(pending)))
        a, b = (
            words.take(side[pending, None] + offsets, mode="clip")
            for side in (left, right)
        )
        mismatch_idx = (a != b).argmax(axis=1)
        diff = (a ^ b)[np.arange(len(mismatch_idx)), mismatch_idx]
        equal_bytes = (
            offsets[mismatch_idx] + np.bitwise_count(~diff & (diff - np.uint64(1))) // 8
        )
        differs = diff != 0
        lengths[pending[differs]] = np.minimum(
            lengths[pending[differs]], equal_bytes[differs]
        )
        offset = offsets[-1] + 8
        pending = pending[~differs & (lengths[pending] > offset)]
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique zero sentinel."""
    if np.bincount(symbols).max() == 1:
        return np.argsort(symbols).astype(np.int32)
    is_s_type = _is_smaller_than_next(symbols)
    is_lms = np.zeros(len(symbols), bool)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)

    # Inducing from leftmost S-type (LMS) positions in any order sorts the LMS substrings.
    initial_order = _induce_all(
        symbols, is_s_type, lms_starts[_stable_argsort(symbols.take(lms_starts))]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1).take(
        initial_order.compress(is_lms.take(initial_order))
    )
    names = _name_lms_substrings(symbols, lms_starts, lms_order)
    return _induce_all(symbols, is_s_type, lms_starts.take(_sort_suffixes(names)))


def _is_smaller_than_next(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. A run of equal symbols shares one type, and the sentinel is S-type."""
    is_run_start = run_starts(symbols)
    run_symbols = symbols.compress(is_run_start)
    return np.append(run_symbols[:-1] < run_symbols[1:], True).take(
        np.cumsum(is_run_start) - 1
    )


def _name_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank, given the substrings' sorted ``order``."""
    starts = lms_starts.take(order)
    lengths = np.append(np.diff(lms_starts), 0).take(order) + 1
    is_new = run_starts(lengths)
    pending, offset = np.flatnonzero(~is_new), 0
    while len(pending) > _VECTORIZE_THRESHOLD:
        shifted = symbols[offset:]
        differs = shifted.take(starts[pending]) != shifted.take(starts[pending - 1])
        is_new[pending[differs]] = True
        offset += 1
        pending = pending.compress(~differs & (lengths[pending] > offset))
    for i in pending:
        previous, current = (
            symbols[start : start + lengths[i]] for start in starts[i - 1 : i + 1]
        )
        is_new[i] = not np.array_equal(previous, current)
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(is_new) - 1
    return names


def _induce_all(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS seeds, then S-type suffixes from the L-type ones."""
    l_suffixes = _induce(symbols, ~is_s_type, seeds)
    # The S-type pass is the L-type pass in reverse. Exclude the sentinel, which always sorts first.
    induce_mask = is_s_type.copy()
    induce_mask[-1] = False
    l_seeds = l_suffixes.compress(induce_mask.take(l_suffixes - 1))
    s_suffixes = _induce(symbols.max() - symbols, induce_mask, l_seeds[::-1])[::-1]

    counts = np.bincount(2 * symbols + is_s_type)
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    order = np.empty(len(symbols), np.int32)
    order[~is_s_slot] = l_suffixes
    order[is_s_slot] = np.append(np.int32(len(symbols) - 1), s_suffixes)
    return order


def _induce(
    symbols: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the order of the suffixes selected by ``induce_mask`` from the sorted ``seeds``.

    Each symbol has a bucket with slots for its selected suffixes, followed by its seeds. A single
    scan writes each entry's text predecessor, if selected, to the next free slot in the
    predecessor's bucket. Entries up to the first empty slot are processed as one batch.
    """
    n_buckets = int(symbols.max()) + 1
    seed_symbols = symbols.take(seeds)
    induced_counts = np.bincount(symbols.compress(induce_mask), minlength=n_buckets)
    bucket_sizes = induced_counts + np.bincount(seed_symbols, minlength=n_buckets)
    next_free = np.cumsum(bucket_sizes) - bucket_sizes
    n_slots = int(bucket_sizes.sum())
    slots = np.full(n_slots + 1, _EMPTY, np.int32)
    seed_slots = np.arange(len(seeds)) + np.cumsum(induced_counts).take(seed_symbols)
    slots[seed_slots] = seeds
    is_induced_slot = slots[:n_slots] == _EMPTY
    prev_bucket = np.full(len(symbols), _EMPTY, np.int32)
    prev_bucket[1:] += (symbols[:-1] + 1) * induce_mask[:-1]

    pos, last_batch_size = 0, _VECTORIZE_THRESHOLD
    while pos < n_slots:
        lookahead = slots[pos : pos + 2 * last_batch_size]
        is_empty = lookahead == _EMPTY
        batch_size = int(is_empty.argmax()) or len(lookahead)
        if batch_size < _VECTORIZE_THRESHOLD:
            batch_size = min(4 * _VECTORIZE_THRESHOLD, n_slots - pos)
            _place_sequentially(
                range(pos, pos + batch_size),
                slots.data,
                next_free.data,
                prev_bucket.data,
            )
        else:
            _place_vectorized(lookahead[:batch_size], slots, next_free, prev_bucket)
        pos = pos + batch_size
        last_batch_size = batch_size
    return slots[:n_slots].compress(is_induced_slot)


def _place_vectorized(
    entries: np.ndarray,
    slots: np.ndarray,
    next_free: np.ndarray,
    prev_bucket: np.ndarray,
) -> None:
    buckets = prev_bucket.take(entries)
    entry_idx = np.flatnonzero(buckets != _EMPTY)
    entry_idx = entry_idx.take(_stable_argsort(buckets.take(entry_idx)))
    buckets = buckets.take(entry_idx)
    bounds = np.flatnonzero(np.append(run_starts(buckets), True))
    starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]
    used_buckets = buckets.take(starts)
    target_slots = (next_free.take(used_buckets) - starts).repeat(counts) + np.arange(
        len(buckets)
    )
    slots[target_slots] = entries.take(entry_idx) - 1
    next_free[used_buckets] += counts


def _place_sequentially(
    positions: range, slots: memoryview, next_free: memoryview, prev_bucket: memoryview
) -> None:
    """Place entries one by one, which is faster when each depends on the previous, as in a run."""
    for pos in positions:
        entry = slots[pos]
        if (bucket := prev_bucket[entry]) != _EMPTY:
            slots[next_free[bucket]] = entry - 1
            next_free[bucket] += 1


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Argsort in passes of up to 16 bits, for which NumPy's stable sort uses radix sort."""
    max_symbol = symbols.max(initial=0)
    order = symbols.astype(np.uint8 if max_symbol < 1 << 8 else np.uint16).argsort(
        kind="stable"
    )
    if max_symbol >= 1 << 16:
        order = order.take(
            (symbols.take(order) >> 16).astype(np.uint16).argsort(kind="stable")
        )
    return order
