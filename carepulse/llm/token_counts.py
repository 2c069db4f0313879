"""Token counts under a unigram language model, without writing the tokens.

A unigram tokenizer splits each word into the vocabulary pieces of highest
total log-probability. Texts repeat words and words share beginnings, so the
distinct words of a block are inserted in a trie, and the best score and number
of pieces up to a character are computed once for all words that share it. The
count at a word's last character is its number of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carepulse.llm.blocks import segment_sums, text_blocks

WORD_START = "▁"
# Distinct words that a Python worker remembers.
REMEMBERED_WORDS = 500_000


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the vocabulary's pieces.

    The file ranks its pieces by frequency. Frequencies of words and word parts
    fall off as one over their rank, which gives each piece its probability.
    """
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    ranked = sorted(ids, key=lambda i: (-vocabulary.get_score(i), i))
    total = float(np.log(np.sum(1.0 / np.arange(1, len(ranked) + 1))))
    return {vocabulary.id_to_piece(i): -float(np.log(rank)) - total for rank, i in enumerate(ranked, 1)}


class TrieCounter:
    """Numbers of tokens of words; a character outside the vocabulary costs one token for each of its bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        """Count the tokens of new words.

        In sorted order a word's path through the trie is the previous word's
        up to their common beginning, so the current path is the only part of
        the trie that has to be held.
        """
        scores, longest, known = self.scores, self.longest, self.known
        path, best, count = "", [0.0], [0]
        for word in sorted(words):
            shared = len(os.path.commonprefix((path, word)))
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                top, pieces = best[end - 1] + self.unknown * size, count[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, pieces = best[start] + score, count[start] + 1
                best.append(top)
                count.append(pieces)
            path = word
            known[word] = count[-1]


@lru_cache(maxsize=2)
def _counter(path: str) -> TrieCounter:
    return TrieCounter(unigram_scores(path))


def _count(batches: Iterator[pa.RecordBatch], path: str):
    counter = _counter(path)
    for rows, data, offsets in text_blocks(batches):
        space = (data == 32) | ((data >= 9) & (data <= 13))
        marks = np.zeros(len(data) + 1, bool)
        marks[:-1][space] = marks[1:][space] = True  # white space stands alone, between words
        marks[offsets] = True
        starts = np.flatnonzero(marks)
        if len(data) == 0:
            counts, bounds = np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        else:
            words = pa.StringArray.from_buffers(
                len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
            ).dictionary_encode()
            distinct = words.dictionary.to_pylist()
            if len(counter.known) > REMEMBERED_WORDS:
                counter.known.clear()
            marked = [None if w in _SPACES else WORD_START + w for w in distinct]
            counter.learn([w for w in marked if w is not None and w not in counter.known])
            tokens = np.array([0 if w is None else counter.known[w] for w in marked], np.int64)
            codes = words.indices.to_numpy()
            counts, bounds = tokens[codes], np.searchsorted(starts, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(segment_sums(counts, bounds)), pa.array(segment_sums((counts > 0).astype(np.int64), bounds))],
            ["doc_id", "n_tokens", "n_words"],
        )


_SPACES = frozenset(" \t\n\v\f\r")


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count every text's tokens: ``doc_id``, ``n_tokens`` and ``n_words`` (runs without ASCII white space).

    White space itself costs nothing, as each word's first piece carries it.
    NULL and empty texts have 0 of both; repeated rows are counted each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_count, path=vocabulary), f"doc_id {kind}, n_tokens long, n_words long")
