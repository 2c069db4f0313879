"""Text columns of Arrow batches as flat byte arrays, cut into blocks of bounded size.

The operators that run numpy inside tasks work on whole blocks of texts at
once. A block holds complete texts and about ``max_bytes`` bytes, so memory
stays bounded whatever the batch size; only one text longer than that makes a
larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
# For work that takes many arrays of a block's size and gains nothing from larger blocks.
SMALL_BLOCK = 1 << 20


def text_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, UTF-8 bytes of their texts, offsets of each text); NULL texts are empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        text = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = text.buffers()[2]
        flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(text):
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), len(text))
            cut = offsets[start : stop + 1]
            yield batch.slice(start, stop - start), flat[cut[0] : cut[-1]], cut - cut[0]
            start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each position in a block, the index of the text that holds it."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; empty segments give 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
