"""Sort the suffixes of a shard by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from tableferry.llm.batches import mark_run_starts

_QGRAM_LENGTH = 7
_REFINE_BATCH_SIZE = 1 << 15


def pack_eight_grams(text: np.ndarray) -> np.ndarray:
    """Return the 8 bytes at each position as a big-endian integer, zero-padded past the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a byte array, sorted by at least the first `depth` bytes.

    Suffixes are first bucketed by q-gram, and each points to its bucket's first slot. A bucket
    with a common prefix of d bytes is sorted by the pointers at offset d. Pointers are updated in
    place, so each step builds on all previous refinements. Suffixes that remain in the same
    bucket share those d bytes plus the common prefix of the bucket they pointed to.
    """
    size = len(text)
    remaining = np.minimum(np.arange(size, 0, -1), _QGRAM_LENGTH).astype(np.uint64)
    q_grams = pack_eight_grams(text) >> np.uint64(8) << np.uint64(8) | remaining
    order = np.argsort(q_grams).astype(np.int32)
    pointers = np.full(size + 1, -1, np.int32)
    prefix_lengths = np.full(size + 1, _QGRAM_LENGTH, np.int32)

    def split_buckets(
        slots: np.ndarray, suffixes: np.ndarray, sorted_keys: np.ndarray
    ) -> np.ndarray:
        """Start a bucket at each new key, and return the slots that still need refining."""
        is_bucket_start = mark_run_starts(sorted_keys)
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        return slots[~is_singleton & (prefix_lengths[suffixes] < depth)]

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        suffixes = order[slots]
        successors = suffixes + prefix_lengths[suffixes]
        keys = pointers[suffixes].astype(np.int64) * (size + 1) + pointers[successors]
        prefix_lengths[suffixes] += prefix_lengths[successors]
        key_order = np.argsort(keys, kind="stable")
        order[slots] = suffixes = suffixes[key_order]
        return split_buckets(slots, suffixes, keys[key_order])

    unsorted = split_buckets(np.arange(size, dtype=np.int32), order, q_grams[order])
    while len(unsorted):
        first_slots = np.unique(pointers[order[unsorted[::_REFINE_BATCH_SIZE]]])
        bucket_batches = np.split(unsorted, np.searchsorted(unsorted, first_slots[1:]))
        unsorted = np.concatenate([refine_buckets(slots) for slots in bucket_batches])
    return order


def mark_first_occurrences(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Mark the first occurrence of each `length`-byte substring among the ascending `starts`."""
    is_candidate = np.zeros(len(text), bool)
    is_candidate[starts] = True
    order = build_suffix_array(text, length)
    order = order[is_candidate[order]]
    grams = pack_eight_grams(text) >> np.uint64(8 * max(8 - length, 0))
    matches = np.arange(1, len(order))
    for offset in (max(length - 8, 0), *range(0, length - 8, 8)):
        matches = matches[
            grams[order[matches] + offset] == grams[order[matches - 1] + offset]
        ]
    is_run_start = np.ones(len(order), bool)
    is_run_start[matches] = False
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = True
    return is_first[starts]
