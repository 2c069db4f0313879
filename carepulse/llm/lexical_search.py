"""Ranked search for a set of items in a corpus far larger than they are.

The search is reversed: the items' terms make an inverted index small enough
for every task, and the documents stream through it. Each task keeps a heap of
the best documents for each item; the heaps are merged at the end. Scores are
those of BM25 in whole numbers, so they are the same on any machine and with
any partitioning.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from carepulse.llm.blocks import ranges, text_blocks
from carepulse.llm.words import TERM_BYTES, lowered_words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 20
# So many (item, term) pairs are searched for at once, about 50 bytes each in every task.
INDEXED_TERMS = 1_000_000
# Scores of so many (document, item) pairs are held at a time.
HELD_SCORES = 1 << 18
# Tasks' heaps are merged in so many groups first.
MERGES = 256


@dataclass(frozen=True)
class ItemIndex:
    """The items' terms, and for each term the items that hold it and how often."""

    terms: pa.Array
    bounds: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    ids: list

    @classmethod
    def of(cls, postings: list[Row]) -> ItemIndex:
        """From rows of ``item_id``, ``term`` and ``repeats``."""
        ids = list(dict.fromkeys(r.item_id for r in postings))
        place = {item: i for i, item in enumerate(ids)}
        rows = sorted((r.term.encode(), place[r.item_id], r.repeats) for r in postings)
        terms = list(dict.fromkeys(r[0] for r in rows))
        number = {t: i for i, t in enumerate(terms)}
        sizes = np.bincount([number[r[0]] for r in rows], minlength=len(terms))
        return cls(
            pa.array(terms, pa.large_binary()), np.concatenate([[0], np.cumsum(sizes)]),
            np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64), ids,
        )

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The terms of each text, and text, indexed term and count wherever a text holds one."""
        words, bounds = lowered_words(data, offsets, TERM_BYTES)
        found = pc.fill_null(pc.index_in(words.dictionary, value_set=self.terms), -1).to_numpy()
        term = found[words.indices.to_numpy()].astype(np.int64)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pairs, tf = np.unique(text[term >= 0] * len(self.terms) + term[term >= 0], return_counts=True)
        return np.diff(bounds), pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms)), tf


def _statistics(batches: Iterator[pa.RecordBatch], index: ItemIndex):
    """Totals of one task: documents with a term (-1), terms of all documents (-2), documents that hold each indexed term."""
    documents = total = 0
    holders = np.zeros(len(index.terms), np.int64)
    for _, data, offsets in text_blocks(batches):
        n, _, term, _ = index.counts(data, offsets)
        documents, total = documents + int((n > 0).sum()), total + int(n.sum())
        holders += np.bincount(term, minlength=len(holders))
    held = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([[-1, -2], held])), pa.array(np.concatenate([[documents, total], holders[held]]))], ["term", "n"]
    )


def _best(batches: Iterator[pa.RecordBatch], index: ItemIndex, weights: np.ndarray, documents: int, total: int, best: int, kind: pa.DataType):
    """The best documents of one task for each item."""
    heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]  # (score, -doc_id), the worst first
    floor, floor_id = np.zeros(len(heaps), np.int64), np.full(len(heaps), np.iinfo(np.int64).min)
    for rows, data, offsets in text_blocks(batches):
        ids = rows.column("doc_id").to_numpy()
        n, text, term, tf = index.counts(data, offsets)
        m = 100 - 25 + 25 * n * documents // max(1, total)
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[text]))
        # Short runs of texts, so that the heaps soon tell which scores matter.
        step = max(1, HELD_SCORES // len(heaps))
        for first in range(0, len(ids), step):
            here = slice(*np.searchsorted(text, [first, first + step]))
            size = np.diff(index.bounds)[term[here]]
            posting = ranges(index.bounds[term[here]], size)
            scores = np.zeros((min(step, len(ids) - first), len(heaps)), np.int64)
            np.add.at(scores, (np.repeat(text[here] - first, size), index.items[posting]), np.repeat(value[here], size) * index.repeats[posting])
            own = ids[first : first + step, None]
            for d, i in np.argwhere((scores > floor) | (scores == floor) & (scores > 0) & (own < floor_id)).tolist():
                entry, heap = (int(scores[d, i]), -int(ids[first + d])), heaps[i]
                if len(heap) < best:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == best:
                    floor[i], floor_id[i] = heap[0][0], -heap[0][1]
    found = [(index.ids[i], -d, s) for i, heap in enumerate(heaps) for s, d in heap]
    item, doc, score = zip(*found) if found else ([], [], [])
    yield pa.RecordBatch.from_arrays(
        [pa.array(item, kind), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["item_id", "doc_id", "score"]
    )


def _ranked(found: DataFrame, best: int, *groups: str) -> DataFrame:
    order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_items(docs: DataFrame, items: DataFrame, best: int = BEST, indexed_terms: int = INDEXED_TERMS) -> DataFrame:
    """The ``best`` highest-scoring documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of all other characters than
    ASCII ones; only A-Z are lower-cased. A document scores for each term of
    the item that it holds, repeats in the item included; only scores above 0
    are returned, equal ones by ascending ``doc_id``. NULL texts have no terms.
    Items with equal ``item_id`` are searched for as one; rows with equal
    ``doc_id`` rank each by itself. Items are indexed in blocks of about
    ``indexed_terms`` different terms each; an item is never split.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.explode(F.regexp_extract_all("text", F.lit(TERM), 0))
    postings = items.select("item_id", terms.alias("term")).select(
        "item_id", F.translate("term", capitals, capitals.lower()).alias("term")
    ).groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    blocks = -(-postings.count() // indexed_terms)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    kind = pa.string() if item_type == "string" else pa.int64()
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    for block in range(blocks):
        index = ItemIndex.of(postings.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect())
        if not index.ids:
            continue
        counted = texts.mapInArrow(partial(_statistics, index=index), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        n = {r.term: r.n for r in counted.collect()}  # one row for each indexed term
        documents, total = n.get(-1, 0), n.get(-2, 0)
        weights = np.array([int(1000 * math.log((2 * documents + 2) / (2 * n.get(t, 0) + 1))) for t in range(len(index.terms))], np.int64)
        work = partial(_best, index=index, weights=weights, documents=documents, total=total, best=best, kind=kind)
        found = found.union(texts.mapInArrow(work, f"item_id {'string' if item_type == 'string' else 'long'}, doc_id long, score long"))
    few = _ranked(found.withColumn("merge", F.spark_partition_id() % MERGES), best, "merge")
    return _ranked(few, best).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
