"""The words of a block of texts as one Arrow array, to count and look up by their exact bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from carepulse.llm.features import word_spans

# Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# The bytes of terms: ASCII letters and digits and all other characters than ASCII ones.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# The bytes of words between ASCII white space.
SPACED_BYTES = np.ones(256, bool)
SPACED_BYTES[[9, 10, 11, 12, 13, 32]] = False


def lowered_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a block with A-Z in lower case, and the bounds of each text's words among them."""
    starts, ends = word_spans(data, offsets, kind)
    if len(starts) == 0:
        return pa.array([], pa.large_binary()).dictionary_encode(), np.zeros(len(offsets), np.int64)
    # Words and the gaps between them take turns.
    edges = np.stack([starts, ends], axis=1).reshape(-1).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(LOWER[data])])
    words = pieces.take(pa.array(np.arange(0, len(edges) - 1, 2)))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)
