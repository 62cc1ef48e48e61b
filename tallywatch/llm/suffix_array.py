"""Suffix array construction and repeated n-gram detection over integer tokens."""

import numpy as np

from tallywatch.llm.parcels import flag_run_starts


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, where each iteration sorts only the suffixes that are still tied
    (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(tokens)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = tokens
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied][order]
        is_group_start = flag_run_starts(keys[order])
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (
            ranks[starts] * (size + 1) + ranks[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffixes


def count_owners_per_run(
    tokens: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each position, count the distinct owners that contain the n-gram of ``length`` tokens starting there.

    Suffixes that share a prefix of that length are adjacent in the suffix array. The last token must
    be a unique sentinel.
    """
    suffixes = build_suffix_array(tokens)
    matching = np.arange(1, len(tokens))
    for offset in range(length):
        matching = matching[
            tokens[suffixes[matching] + offset]
            == tokens[suffixes[matching - 1] + offset]
        ]
    is_interval_start = np.ones(len(tokens), np.int64)
    is_interval_start[matching] = 0
    interval_ids = np.cumsum(is_interval_start)
    interval_owner_keys = np.sort(interval_ids << 32 | owner_ids[suffixes])
    counts = np.empty(len(tokens), np.int64)
    counts[suffixes] = np.bincount(
        interval_owner_keys[flag_run_starts(interval_owner_keys)] >> 32
    )[interval_ids]
    return counts
