"""Byte-level BPE ids of whole texts, encoding each distinct piece of text once.

A byte-level BPE tokenizer first splits a text into words, numbers, runs of
punctuation and white space, and then encodes each of them alone. Texts repeat
their words, so a block is cut at places where that split is certain to fall,
the distinct pieces are encoded by the ``tokenizers`` library, and the ids are
put together again. The result equals encoding each whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from carepulse.llm.blocks import ranges

# Distinct pieces that a Python worker remembers, about 200 bytes each.
REMEMBERED_PIECES = 800_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True
_SPACE_LIKE = np.zeros(256, bool)
_SPACE_LIKE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xA0, 0x85]] = True
_SPACE_LIKE[0x80:0xC0] = True


# Byte-level BPE writes each byte as one printable character: printable Latin-1
# characters stand for themselves, the other bytes for the characters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SYMBOLS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(_OTHERS)}


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _encoder(path: str, remembered: int) -> "PieceEncoder":
    return PieceEncoder(path, remembered)


def encoder(path: str, remembered: int = REMEMBERED_PIECES) -> "PieceEncoder":
    """The encoder for a file, kept with its remembered pieces between the tasks of a Python worker."""
    return _encoder(path, remembered)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions before which the tokenizer's own split always falls.

    These are: before a space that a letter follows; between a letter and
    punctuation; and before a letter after punctuation or after a single line
    break. Apostrophes are left alone, as they start contractions.
    """
    if len(data) < 2:
        return np.zeros(0, np.int64)
    left, right = data[:-1], data[1:]
    latin = right == 0xC3
    before_space = np.flatnonzero((left == 32) & (_LETTER[right] | latin))
    word_end = np.flatnonzero(_LETTER[left] & (_PUNCTUATION[right] | (right == 10))) + 1
    line_start = (left == 10) & _LETTER[right]
    line_start[1:] &= ~_SPACE_LIKE[data[:-2]]
    word_start = np.flatnonzero((_PUNCTUATION[left] & _LETTER[right]) | line_start) + 1
    return np.concatenate([before_space, word_end, word_start])


class PieceEncoder:
    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(sorted(added, key=len, reverse=True)) or b"(?!)")
        self.merges = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    def _ids(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8")
        if text.lstrip(" ").isalpha() and text.count(" ") <= 1:
            # One word: nothing to split, so the merges apply to it directly.
            return [t.id for t in self.merges.tokenize(piece.decode("latin-1").translate(BYTE_SYMBOLS))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[bytes]) -> None:
        for i in range(0, len(pieces), 4096):
            part = pieces[i : i + 4096]
            ids = [self._ids(p) for p in part]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((x for e in ids for x in e), np.uint32, int(sizes.sum())).tobytes()
            ends = np.cumsum(sizes) * 4
            for p, end, size in zip(part, ends.tolist(), (sizes * 4).tolist()):
                self.known[p] = flat[end - size : end]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in a row, and the offsets of each text's ids."""
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        marks = np.zeros(len(data) + 1, bool)
        marks[cut_points(data)] = True
        marks[offsets] = True
        for found in self.added.finditer(np.ascontiguousarray(data)):
            start, end = found.span()
            if np.searchsorted(offsets, end, side="left") == np.searchsorted(offsets, start, side="right"):
                # Added tokens such as <|endoftext|> are one piece; the texts around them are split by themselves.
                marks[start + 1 : end] = False
                marks[[start, end]] = True
        starts = np.flatnonzero(marks)
        pieces = pa.BinaryArray.from_buffers(
            pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > self.remembered:
            self.known.clear()
        self._learn([p for p in distinct if p not in self.known])
        own = [self.known[p] for p in distinct]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        flat = np.frombuffer(b"".join(own), np.uint32)
        codes = pieces.indices.to_numpy()
        counts = sizes[codes]
        ids = flat[ranges((np.cumsum(sizes) - sizes)[codes], counts)]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        return ids, ends[np.searchsorted(starts, offsets)]
