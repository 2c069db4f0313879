"""Tokenizing, archives, packing and token counts (texts are made up for the tests)."""

from __future__ import annotations

import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carepulse.llm import packing, token_archive, token_counts
from carepulse.llm.blocks import text_blocks
from carepulse.llm.tokens import encoder, tokenizer_path
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_whole_texts(whole):
    parts = ["a", "The", "don't", " ", "  ", "\n", "\n\n", "\t", ".", "...", "'", "'s", "é", "É", "ß", "—", "123", " 7", "!", "×",
             "<|endoftext|>", "中文", "🙂", "\r\n", "\x1c", "\x85", " "]
    draw = random.Random(1)
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(5000)] + ODD_TEXTS
    for rows, data, offsets in text_blocks(iter([pa.record_batch({"text": pa.array(texts)})]), 10_000):
        ids, bounds = encoder(tokenizer_path()).encode(data, offsets)
        for text, a, b in zip(rows.column("text").to_pylist(), bounds, bounds[1:]):
            assert ids[a:b].tolist() == whole(text), repr(text)[:80]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_archive_gives_back_all_ids_in_order(spark, odd_documents, whole, plane_bits):
    path = tempfile.mkdtemp() + "/archive"
    token_archive.write_token_archive(odd_documents, path, tokenizer_path(), plane_bits=plane_bits)
    start = 0
    for row, text in zip(token_archive.read_token_archive(spark, path).orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        assert (row.start, row.value) == (start, whole(text) + [0])
        start += row.n_tokens


def test_archive_of_no_documents(spark, documents):
    path = tempfile.mkdtemp() + "/archive"
    token_archive.write_token_archive(documents([]), path, tokenizer_path())
    assert token_archive.read_token_archive(spark, path).count() == 0


def test_packed_pieces_rebuild_every_document(odd_documents, whole):
    rows = packing.pack_sequences(odd_documents, tokenizer_path(), capacity=64).collect()
    filled = {}
    for row in rows:
        ids = (whole(ODD_TEXTS[row.doc_id]) + [2])[row.start : row.start + row.length]
        assert len(ids) == row.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == row.ids_crc32
        assert row.length == 64 or row.piece == 0
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(r.length for r in rows) == sum(len(whole(t)) + 1 for t in ODD_TEXTS)
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_no_documents(documents):
    assert packing.pack_sequences(documents([]), tokenizer_path()).count() == 0


@pytest.mark.parametrize("pieces", [50, 5_000, 50_000, 500_000])
def test_packing_needs_no_more_sequences_than_best_fit(pieces):
    counts = np.bincount(np.random.default_rng(3).integers(1, 1025, pieces), minlength=1025)
    patterns = packing.chosen_patterns(counts, 1024)
    held = sum(np.bincount(pattern, minlength=1025) * copies for pattern, copies in patterns)
    assert (held == counts).all() and all(pattern.sum() <= 1024 for pattern, _ in patterns)
    used = sum(copies for _, copies in patterns)
    assert used <= sum(copies for _, copies in packing.best_fit(counts, 1024))
    # No two pieces over half a sequence share one, and no sequence holds more than it can.
    assert used <= 1.005 * max((counts * np.arange(1025)).sum() / 1024, counts[513:].sum()) + 2


def test_fractional_solution_covers_most_of_each_common_length():
    counts = np.bincount(np.random.default_rng(5).integers(100, 400, 200_000), minlength=1025)
    covered = sum(np.bincount(pattern, minlength=1025) * copies for pattern, copies in packing.fractional_solution(counts, 1024))
    assert np.minimum(covered, counts).sum() > 0.7 * counts.sum()
    rounded, left = packing.rounded_patterns(counts, 1024)
    assert rounded and (left >= 0).all()


def test_unigram_counts_equal_a_full_search(odd_documents):
    scores = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "a": -3.5, "b": -3.5, "abb": -4.0, "▁ab": -3.0, "ba": -2.2}
    counter = token_counts.TrieCounter(scores)
    draw = random.Random(2)
    words = {"▁" + "".join(draw.choice("abé") for _ in range(draw.randrange(9))) for _ in range(400)}
    counter.learn(sorted(words))

    def splits(word):
        """Score and number of tokens of every way to split a word."""
        if not word:
            return [(0.0, 0)]
        size = len(word[0].encode())
        found = [(s + counter.unknown * size, n + size) for s, n in splits(word[1:])]
        for end in range(1, min(len(word), 3) + 1):
            if word[:end] in scores:
                found += [(s + scores[word[:end]], n + 1) for s, n in splits(word[end:])]
        return found

    for word in words:
        ways = splits(word)
        top = max(s for s, _ in ways)
        assert counter.known[word] in {n for s, n in ways if s > top - 1e-9}, word
    rows = {r.doc_id: r for r in token_counts.count_tokens(odd_documents, token_counts.vocabulary_path()).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0].n_tokens == rows[1].n_tokens == rows[2].n_tokens == 0
    assert rows[6].n_tokens == rows[7].n_tokens > 0 and rows[10].n_words == 20_000
