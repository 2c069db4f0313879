"""Suffix arrays by induced sorting, and common prefixes of neighbouring suffixes, in numpy.

Induced sorting classifies each suffix as smaller (S) or larger (L) than the
next one. Only the leftmost S suffix of each run has to be sorted; one scan of
the buckets by first character then puts all L suffixes in order, and one scan
back all S suffixes. Suffixes of a bucket are moved together here, in as many
waves as the longest run of that character needs.
"""

from __future__ import annotations

import numpy as np


def _spread(chars: np.ndarray, n_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by character, each item's place within its character, and the counts."""
    order = np.argsort(chars, kind="stable")
    counts = np.bincount(chars, minlength=n_chars)
    within = np.arange(len(chars)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order, within, counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost smaller ones."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.full(len(text), -1, np.int32)
    head, tail = starts.copy(), ends.copy()
    seeds = np.searchsorted(text[leftmost], np.arange(257))

    def put_larger(previous: np.ndarray) -> None:
        chars = text[previous]
        order, within, number = _spread(chars, 256)
        array[head[chars[order]] + within] = previous[order]
        head[:] += number

    def put_smaller(previous: np.ndarray) -> None:
        chars = text[previous]
        order, within, number = _spread(chars, 256)
        array[tail[chars[order]] - 1 - within] = previous[order]
        tail[:] -= number

    def before(found: np.ndarray, kind: bool) -> np.ndarray:
        previous = found[found > 0] - 1
        return previous[smaller[previous] == kind]

    put_larger(np.array([len(text) - 1], np.int32))
    present = np.flatnonzero(counts).tolist()
    for c in present:
        done = starts[c]
        while done < head[c]:
            wave = array[done : head[c]]
            done = head[c]
            put_larger(before(wave, False))
        put_larger(before(leftmost[seeds[c] : seeds[c + 1]], False))
    for c in reversed(present):
        done = ends[c]
        while tail[c] < done:
            wave = array[tail[c] : done][::-1]
            done = tail[c]
            put_smaller(before(wave, True))
        put_smaller(before(array[starts[c] : head[c]][::-1], True))
    return array


def _names(text: np.ndarray, ordered: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number sorted substrings so that equal ones share a number."""
    same = np.zeros(len(ordered), bool)
    todo = np.flatnonzero(sizes[1:] == sizes[:-1]) + 1
    at = 0
    while len(todo):
        equal = text[ordered[todo] + at] == text[ordered[todo - 1] + at]
        todo = todo[equal]
        at += 1
        over = sizes[todo] <= at
        same[todo[over]] = True
        todo = todo[~over]
    return np.cumsum(~same) - 1


def _rank_sequences(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of many different names.

    The length they are compared on doubles each time, and only those that are
    still equal to another are sorted again.
    """
    n, length = len(names), 1
    order = np.argsort(names)
    places, key = np.arange(n), names[order]
    rank = np.zeros(n + 1, np.int64)
    while True:
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        group = places[np.maximum.accumulate(np.where(new[:-1], np.arange(len(key)), 0))]
        rank[order[places]] = group + 1
        tied = ~(new[:-1] & new[1:])
        places, group = places[tied], group[tied]
        if len(places) == 0:
            return order
        # Beyond the end, ranks are 0.
        key = (group << 32) | rank[np.minimum(order[places] + length, n)]
        by = np.argsort(key)
        order[places], key = order[places][by], key[by]
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array (uint8) in ascending order; the end of text comes before any byte."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    rises = np.zeros(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    differs = np.ones(n, bool)
    differs[:-1] = text[:-1] != text[1:]
    decides = np.where(differs, np.arange(n), n)
    smaller = rises[np.minimum.accumulate(decides[::-1])[::-1]]
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) == 0:
        return _induce(text, smaller, leftmost)
    first = leftmost[np.argsort(text[leftmost], kind="stable")]
    array = _induce(text, smaller, first)
    place = np.full(n, -1, np.int32)
    place[leftmost] = np.arange(len(leftmost))
    ordered = array[place[array] >= 0]
    # A substring reaches to the next leftmost suffix; the last one to the end, which nothing equals.
    sizes = np.append(np.diff(leftmost) + 1, 0)[place[ordered]]
    sizes[place[ordered] == len(leftmost) - 1] = -1
    names = _names(text, ordered, sizes)
    if names[-1] < len(names) - 1:
        sequence = np.empty(len(names), np.int64)
        sequence[place[ordered]] = names
        ordered = leftmost[_rank_sequences(sequence)]
    return _induce(text, smaller, ordered)


def common_prefixes(text: np.ndarray, array: np.ndarray, limit: int) -> np.ndarray:
    """For each position of the text, how many bytes its suffix shares with the one before it in the suffix array.

    This is the permuted longest-common-prefix array, kept in text order and
    counted up to ``limit``. ``array`` may leave suffixes out; their places get 0.
    """
    n = len(text)
    shared = np.zeros(n, np.int64)
    if len(array) < 2:
        return shared
    padded = np.concatenate([text, np.zeros(limit + 16, np.uint8)])
    words = np.ndarray((n + limit + 8,), "<u8", buffer=padded.tobytes(), strides=(1,))
    previous = np.full(n, -1, np.int64)
    previous[array[1:]] = array[:-1]
    places = np.flatnonzero(previous >= 0)
    todo, before = places, previous[places]
    for at in range(0, limit, 8):
        x = words[todo + at] ^ words[before + at]
        equal = x == 0
        rest = x[~equal]
        # The lowest bit that differs tells how many whole bytes agree.
        lowest = np.frexp((rest & (~rest + np.uint64(1))).astype(np.float64))[1] - 1
        shared[todo[~equal]] = at + (lowest >> 3)
        todo, before = todo[equal], before[equal]
    shared[todo] = limit
    shared[places] = np.minimum(shared[places], n - np.maximum(places, previous[places]))
    return np.minimum(shared, limit)
