"""Scores of the byte model against a plain version with dictionaries (texts are made up for the tests)."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepulse.llm import compression
from carepulse.llm.compression import score_texts
from tests.llm.conftest import ODD_TEXTS


def words(text):
    return [re.sub(b"[A-Z]", lambda c: c.group().lower(), w) for w in re.findall(b"[^\x20\x09-\x0d]+", (text or "").encode())] + [b"\n"]


def contexts(text, depth):
    line = b"\xff" + re.sub(b"[A-Z]", lambda c: c.group().lower(), (text or "").encode()) + b"\xff"
    return [(line[max(0, i - depth) : i], line[i]) for i in range(1, len(line))]


def plain_scores(texts, learned, depth):
    counts, follow = Counter(w for i, t in enumerate(texts) if i in learned for w in words(t)), defaultdict(Counter)
    for i in learned:
        for context, byte in contexts(texts[i], depth):
            for k in range(len(context) + 1):
                follow[context[k:]][byte] += 1
    total, kinds = sum(counts.values()), len(counts)

    def cost(context, byte):
        log, left_out = 0.0, set()
        for k in range(len(context) + 1):
            here = {b: n for b, n in follow.get(context[k:], {}).items() if b not in left_out}
            if byte in here:
                return log + math.log10(here[byte] / (sum(here.values()) + len(here)))
            if here:
                log += math.log10(len(here) / (sum(here.values()) + len(here)))
            left_out |= set(here)
        return log - math.log10(256 - len(left_out))

    costs = {}
    return {
        i: (i in learned, len(own := words(t)), sum(counts[w] > 0 for w in own), total,
            sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own),
            sum(costs[c] if c in costs else costs.setdefault(c, cost(*c)) for c in contexts(t, depth)))
        for i, t in enumerate(texts)
    }


@pytest.mark.parametrize("depth, common_bytes", [(5, 16 << 20), (3, 600), (6, 0)])
def test_scores_equal_those_of_a_plain_model(documents, depth, common_bytes, monkeypatch):
    monkeypatch.setattr(compression, "WINDOW", 1000)
    draw = random.Random(9)
    syllables = ["an", "the", "é", "Tion", "x", "中", "ing", "\x00", "."]
    some = lambda: "".join(draw.choice(syllables) for _ in range(draw.randrange(1, 5)))
    texts = ODD_TEXTS + [" ".join(some() for _ in range(draw.randrange(30))) for _ in range(80)]
    learned = {i for i in range(len(texts)) if i % 3}
    rows = score_texts(documents(texts), F.col("doc_id") % 3 != 0, depth, common_bytes=common_bytes).collect()
    want = plain_scores(texts, learned, depth)
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:] == pytest.approx(want[r.doc_id], rel=1e-9), r.doc_id


def test_probabilities_of_all_texts_of_a_length_add_up_to_less_than_one(documents):
    every = ["".join(x) for x in itertools.product("ab ", repeat=3)]
    rows = score_texts(documents(["aab aba b a", "bab", *every]), F.col("doc_id") < 2).where("doc_id >= 2").collect()
    assert 0.05 < sum(10**r.score for r in rows) < 1


def test_rare_contexts_are_left_out_of_a_bounded_trie(documents):
    texts = ["common words here"] * 40 + ["rarely seen text."]
    rows = score_texts(documents(texts), F.lit(True), max_edges=110).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert scores[40] < scores[0] < 0 and len(set(round(scores[i], 9) for i in range(40))) == 1
    want = plain_scores(texts, set(range(41)), 5)
    assert scores == pytest.approx({i: w[-1] for i, w in want.items()}, rel=1e-9)


def test_nothing_learned_and_empty_tables(documents):
    assert score_texts(documents([]), F.lit(True)).count() == 0
    row = score_texts(documents(["ab"]), F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(256)) and row.base_score == pytest.approx(0.0)
    twice = documents(["a b"]).union(documents(["a b"]))
    assert len({tuple(r) for r in score_texts(twice, F.lit(True)).collect()}) == 1


def test_a_block_is_counted_in_little_more_memory_than_its_contexts_take():
    draw = np.random.default_rng(3)
    texts = pa.array(["".join(draw.choice(["a tale ", "of two ", "cities "], 9000)) for _ in range(64)])
    batch = pa.record_batch([texts, pa.array([True] * 64)], ["text", "learn"])
    tracemalloc.start()
    counted = sum(b.column("seen").to_numpy().sum() for b in compression._count_edges(iter([batch]), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 64 * (9000 * 7 + 1)
    assert peak < 15 * texts.nbytes
