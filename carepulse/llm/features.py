"""Hashed words and character n-grams of a block of texts, computed for all texts at once."""

from __future__ import annotations

import zlib

import numpy as np

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = _WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words end with their text.

    ``kind`` marks the bytes that make words, by default ASCII letters and
    digits and all bytes of non-ASCII characters.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edge = inside[1:] != inside[:-1]
    starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    # A text that ends in a word next to one that starts with a word: cut there.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, ASCII letters taken in lower case.

    All spans advance together, one byte at a time; of spans over 64 bytes the
    rest goes in as its checksum.
    """
    power = np.uint64(0x100000001B3)
    h = np.full(len(starts), 14695981039346656037, np.uint64)
    lower = _LOWER[data]
    todo = np.flatnonzero(lengths > 0)
    for i in range(64):
        if len(todo) == 0:
            break
        h[todo] = (h[todo] ^ lower[starts[todo] + i]) * power
        todo = todo[lengths[todo] > i + 1]
    for k in todo.tolist():
        rest = lower[starts[k] + 64 : starts[k] + lengths[k]].tobytes()
        h[k] = (h[k] ^ np.uint64(zlib.crc32(rest) + (len(rest) << 32))) * power
    return mixed(h)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text as sorted 64-bit hashes, and each text's offsets in them.

    Words are runs without ASCII white space, ASCII letters in lower case. A
    text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    starts, ends = word_spans(data, offsets, _NOT_SPACE)
    words = span_hashes(data, starts, ends - starts)
    bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)
    sizes = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    first = np.repeat(bounds[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(doc))
    own_width = np.minimum(n_words, width)[doc]
    h = own_width.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for i in range(width):
        word = np.where(own_width > i, padded[first + i], np.uint64(0))
        h = h * np.uint64(0xD6E8FEB86659FD93) + word
        h ^= h >> np.uint64(32)
    h = mixed(h)
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    h, doc = h[new], doc[new]
    return h, np.searchsorted(doc, np.arange(len(offsets)))
