"""Suffix arrays with numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes.

    Larsson and Sadakane's refinement: suffixes sorted by their first bytes
    form groups, and a group is sorted by the groups of the suffixes that
    follow, which doubles the sorted length. Groups of one are left alone.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(7):
        key = (key << np.uint64(8)) | padded[i:i + n]
    # The number of real bytes tells the end of the data from zero bytes.
    key = (key << np.uint64(8)) | np.minimum(n - np.arange(n), 7).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    group = np.zeros(n + 1, dtype=np.int64)
    rank_groups(group, order, np.arange(n), key[order])
    known = 7
    while known < depth:
        place = group[order]
        tied = np.flatnonzero((place == np.append(place[1:], -1)) | (place == np.insert(place[:-1], 0, -1)))
        if not len(tied):
            break
        rows = order[tied]
        after = group[np.minimum(rows + known, n)]
        both = place[tied] * (n + 1) + after
        sort = np.argsort(both, kind="stable")
        order[tied] = rows[sort]
        rank_groups(group, rows[sort], tied, both[sort])
        known *= 2
    return order


def rank_groups(group: np.ndarray, rows: np.ndarray, places: np.ndarray, keys: np.ndarray) -> None:
    """Numbers each run of equal keys by its last place, from 1; 0 is the end of the data."""
    last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    lengths = np.diff(last, prepend=-1)
    group[rows] = np.repeat(places[last] + 1, lengths)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the bytes shared with the suffix
    before it.

    Kasai's rule: if a suffix and its neighbour are both preceded by the same
    byte, they share one byte less than the suffixes one byte earlier. Only
    the others are compared.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    follows = (here > 0) & (before > 0) & (data[here - 1] == data[np.maximum(before, 1) - 1])
    follows[1:] &= before[1:] == before[:-1] + 1
    todo = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(n, dtype=np.int64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded.view(), (n + 1, 8), (1, 1))
    done = 0
    while len(todo):
        a, b = todo + done, before[todo] + done
        inside = np.maximum(a, b) < n
        todo, a, b = todo[inside], a[inside], b[inside]
        same = np.logical_and.accumulate(words[a] == words[b], axis=1).sum(axis=1)
        same = np.minimum(same, n - np.maximum(a, b))
        shared[todo] += same
        todo = todo[same == 8]
        done += 8
    start = np.maximum.accumulate(np.where(follows, 0, here))
    shared = np.where(follows, np.maximum(shared[start] - (here - start), 0), shared)
    return shared[order]
