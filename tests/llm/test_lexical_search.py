"""Ranked search against a plain score of every document for every item (texts are made up for the tests)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from carepulse.llm import lexical_search
from tests.llm.conftest import ODD_TEXTS

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c.group().lower(), t) for t in TERM.findall(text or "")]


def ranking(texts, items, best):
    docs = [Counter(terms(t)) for t in texts]
    held = [sum(d.values()) for d in docs]
    n_docs, total = sum(h > 0 for h in held), sum(held)
    df = Counter(t for d in docs for t in d)
    out = set()
    for item, text in items:
        scores = []
        for i, d in enumerate(docs):
            m = 75 + (25 * held[i] * n_docs // total if total else 0)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in d}
            scores.append((-sum(weight[t] * (10**9 * d[t] // (1000 * d[t] + 12 * m)) for t in terms(text) if t in d), i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:best])}
    return out


def test_ranks_equal_those_of_all_documents_scored_for_all_items(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "HELD_SCORES", 64)
    draw = random.Random(3)
    words = ["Red", "red", "BLUE", "éclair", "É", "x1", "中文", "tree", "a", "it's", "under_score", "rare", "no-one"] + [f"w{i}" for i in range(30)]
    some = lambda n: " ".join(draw.choice(words) for _ in range(draw.randrange(n)))
    texts = ODD_TEXTS + [some(60) for _ in range(300)] + ["Red tree again"] * 40
    items = [(f"i{k}", some(12)) for k in range(25)] + [("none", None), ("empty", ""), ("unknown", "zzz qqq"), ("twice", "rare rare RARE tree")]
    frame = spark.createDataFrame(items, "item_id string, text string")
    for limit in (1_000_000, 40):
        found = lexical_search.search_items(documents(texts), frame, best=7, indexed_terms=limit).collect()
        assert {tuple(r) for r in found} == ranking(texts, items, 7)
        assert len(found) == len({tuple(r) for r in found})


def test_empty_tables_and_repeated_rows(spark, documents):
    items = spark.createDataFrame([(5, "tree"), (5, "leaf")], "item_id int, text string")
    assert lexical_search.search_items(documents([]), items).count() == 0
    assert lexical_search.search_items(documents(["tree"]), items.limit(0)).count() == 0
    assert lexical_search.search_items(documents([None, ""]), items).count() == 0
    same = documents(["tree leaf", "other"]).union(documents(["tree leaf"]))
    rows = sorted(tuple(r) for r in lexical_search.search_items(same, items).collect())
    assert [r[:3] for r in rows] == [(5, 1, 0), (5, 2, 0)] and rows[0][3] == rows[1][3]
