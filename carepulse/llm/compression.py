"""How well a byte model learned from a corpus predicts each document: prediction by partial matching.

The model is a trie of byte contexts with the counts of what follows them. A
byte is predicted from the longest context seen before it. Where it never
followed that one, the model escapes to the context without its oldest byte and
leaves out all bytes that the longer one would have predicted. The logarithms
of these shares add up to the probability of a text.

Counts are gathered from every document to learn from. What a byte costs depends
on contexts with the same latest bytes only, so the trie is searched in parts,
once for each distinct byte and context. The costs of the most frequent ones go
to every task, and so do the most frequent words for the word-count base; the
others find their costs and counts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import BLOCK_BYTES, SMALL_BLOCK, segment_sums, text_blocks
from carepulse.llm.words import LOWER, SPACED_BYTES, lowered_words
from carepulse.session import WorkTables

DEPTH = 5
# Stands before and after every text; no UTF-8 text holds this byte.
END = 0xFF
# So many edges are sent to every task with their costs, about 30 bytes each; rarer ones are joined.
MAX_EDGES = 2_000_000
# Edges whose costs are found in one group.
SHARD_EDGES = 500_000
_LEARNED = np.uint64(1 << 63)
# The words sent to every task, with their counts.
COMMON_BYTES = 16 << 20
# So many bytes are coded at once.
WINDOW = 1 << 18


def _shortened(edges: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Edges from contexts of ``length`` bytes, marked with that length in the highest byte."""
    bits = np.asarray(8 * (length + 1), np.uint64)
    return edges & ((np.uint64(1) << bits) - np.uint64(1)) | np.asarray(length, np.uint64) << np.uint64(56)


def _slot(edges: np.ndarray, slots: int) -> np.ndarray:
    """A place by hash for each edge; ``slots`` is a power of two."""
    return (edges * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _slots(edges: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places of edges by hash, where the most frequent one takes a slot."""
    slots, by_count = np.zeros(1 << (2 * len(edges)).bit_length(), np.int32), np.argsort(counts)
    slots[_slot(edges[by_count], len(slots))] = by_count
    return slots


def _places(edges: np.ndarray, slots: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted edge stands among the sorted ones, if it is there."""
    place = slots[_slot(wanted, len(slots))]
    missed = np.flatnonzero(edges[place] != wanted)
    place[missed] = np.minimum(np.searchsorted(edges, wanted[missed]), len(edges) - 1)
    return place


def context_edges(data: np.ndarray, offsets: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of a block's texts, and the end of each, as an edge from its longest context; a window at a time.

    Contexts begin with their text. An edge holds its byte in the lowest 8 bits
    and the bytes before that in the next ones, the latest first. Yields edges
    and the lengths of their contexts.
    """
    lowered = np.frombuffer(data.tobytes().translate(LOWER.tobytes()), np.uint8)
    line = np.concatenate([np.zeros(depth, np.uint8), np.insert(lowered, offsets, END)])
    length = np.full(len(line), depth, np.int8)
    starts = offsets + np.arange(len(offsets)) + depth
    for k in range(1, depth):
        length[starts[:-1][np.diff(starts) >= k] + k] = k
    for a in range(depth + 1, len(line), WINDOW):
        b = min(a + WINDOW, len(line))
        edges = line[a:b].astype(np.uint64)
        for k in range(1, depth + 1):
            edges |= line[a - k : b - k].astype(np.uint64) << np.uint64(8 * k)
        yield _shortened(edges, length[a:b]), length[a:b]


def _count_edges(batches: Iterator[pa.RecordBatch], depth: int):
    """Each distinct edge of a block, with its count in texts to learn from and in all."""
    for rows, data, offsets in text_blocks(batches):
        every, at = np.empty(len(data) + len(rows), np.uint64), 0
        for edges, _ in context_edges(data, offsets, depth):
            every[at : at + len(edges)] = edges
            at += len(edges)
        learn = np.repeat(rows.column("learn").to_numpy(zero_copy_only=False), np.diff(offsets) + 1)
        # Marked and sorted in place: a block's edges take eight times its bytes.
        np.bitwise_or(every, _LEARNED, out=every, where=learn)
        every.sort()
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        edges, counts = every[first], np.diff(first, append=len(every))
        del every, first
        learned = np.where(edges >= _LEARNED, counts, 0)
        yield pa.RecordBatch.from_arrays([pa.array((edges & ~_LEARNED).astype(np.int64)), pa.array(learned), pa.array(counts)], ["edge", "learned", "seen"])


@dataclass(frozen=True)
class ContextTrie:
    """Byte contexts (nodes) and the bytes that followed them (edges), with logarithms (base 10) of their shares.

    ``first_log`` is an edge's share in its own context, for a search that begins
    there. A node's escape costs what it takes to find a byte new to it. The
    ``parent`` values hold for a search that escaped from the node to the next
    shorter context, whose shares leave out the node's own bytes.
    """

    depth: int
    edges: np.ndarray
    edge_log: np.ndarray
    first_log: np.ndarray
    nodes: np.ndarray
    escape: np.ndarray
    parent_total_log: np.ndarray
    parent_escape: np.ndarray
    unseen: float  # of a byte that never occurred
    slots: np.ndarray  # places of edges by hash, frequent ones first

    @classmethod
    def of(cls, edges: np.ndarray, counts: np.ndarray, depth: int) -> ContextTrie:
        """From distinct edges and their counts; every edge's shorter contexts must have it too."""
        order = np.argsort(edges)
        edges, n = edges[order], counts[order].astype(np.float64)
        if len(edges) == 0:
            none = np.zeros(0)
            return cls(depth, edges, none, none, edges, none, none, none, -float(np.log10(256)), none)
        nodes, first, kinds = np.unique(edges >> np.uint64(8), return_index=True, return_counts=True)
        total = np.add.reduceat(n, first)
        shorter = np.maximum((nodes >> np.uint64(48)).astype(np.int64) - 1, 0)
        parent = np.searchsorted(nodes, _shortened(nodes << np.uint64(8), shorter) >> np.uint64(8))
        # How often the bytes that a node knows follow its parent.
        known = np.add.reduceat(n[np.searchsorted(edges, _shortened(edges, np.repeat(shorter, kinds)))], first)
        new = kinds[parent] - kinds
        rest = np.log10(np.maximum(total[parent] - known + new, 1))
        # Where a parent knows no further byte, the search goes on at no cost.
        parent_escape = np.where(new > 0, np.log10(np.maximum(new, 1)) - rest, 0.0)
        all_log = np.log10(total + kinds)
        return cls(
            depth, edges, np.log10(n), np.log10(n) - np.repeat(all_log, kinds), nodes, np.log10(kinds) - all_log, rest, parent_escape,
            -float(np.log10(256 - kinds[0])), _slots(edges, n),
        )

    def costs(self, edges: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte, given as an edge from its longest context."""
        cost = np.zeros(len(edges))
        escaped_from = np.full(len(edges), -1)
        todo = np.arange(len(edges))
        for k in range(self.depth, -1, -1) if len(self.nodes) else ():
            edge, came = _shortened(edges[todo], k), escaped_from[todo]
            place = _places(self.edges, self.slots, edge)
            found = (self.edges[place] == edge) & (length[todo] >= k)
            place, escaped = place[found], came[found]
            cost[todo[found]] += np.where(escaped >= 0, self.edge_log[place] - self.parent_total_log[escaped], self.first_log[place])
            todo, edge, came = todo[~found], edge[~found], came[~found]
            node = np.minimum(np.searchsorted(self.nodes, edge >> np.uint64(8)), len(self.nodes) - 1)
            seen = (self.nodes[node] == edge >> np.uint64(8)) & (length[todo] >= k)
            escape = np.where(came >= 0, self.parent_escape[came], self.escape[node])
            cost[todo] += np.where(seen, escape, 0.0)
            escaped_from[todo] = np.where(seen, node, came)
        cost[todo] += self.unseen
        return cost


def _edge_costs(table: pa.Table, depth: int, short: np.ndarray, short_counts: np.ndarray) -> pa.Table:
    """The cost of each edge of a group, which has all edges from contexts with the same two latest bytes.

    ``short`` holds the edges from contexts of up to one byte with their counts.
    """
    edges, learned = table.column("edge").to_numpy().astype(np.uint64), table.column("learned").to_numpy()
    length = (edges >> np.uint64(56)).astype(np.int64)
    known = [(length >= k) & (learned > 0) for k in range(2, depth + 1)]
    every, own = np.unique(np.concatenate([short, *[_shortened(edges[x], k) for k, x in enumerate(known, 2)]]), return_inverse=True)
    counts = np.bincount(own, np.concatenate([short_counts, *[learned[x] for x in known]]), len(every))
    cost = ContextTrie.of(every, counts, depth).costs(edges, length)
    return pa.table({"edge": table.column("edge"), "seen": table.column("seen"), "cost": pa.array(cost)})


def _count_words(batches: Iterator[pa.RecordBatch]):
    """Each distinct word of a block, with its count in texts to learn from and in all."""
    for rows, data, offsets in text_blocks(batches, BLOCK_BYTES // 2):
        words, bounds = lowered_words(data, offsets, SPACED_BYTES)
        codes, size = words.indices.to_numpy(), len(words.dictionary)
        learned = np.repeat(rows.column("learn").to_numpy(zero_copy_only=False), np.diff(bounds))
        yield pa.RecordBatch.from_arrays(
            [words.dictionary.cast(pa.binary()), *[pa.array(np.bincount(c, minlength=size).astype(np.int64)) for c in (codes[learned], codes)]],
            ["word", "learned", "seen"],
        )


@dataclass(frozen=True)
class CommonCosts:
    """The costs of frequent edges, in ascending order of these."""

    edges: np.ndarray
    cost: np.ndarray
    slots: np.ndarray

    def of(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each edge's cost, 0 for those that are not here, and which these are."""
        if len(self.edges) == 0:
            return np.zeros(len(edges)), np.ones(len(edges), bool)
        place = _places(self.edges, self.slots, edges)
        rare = self.edges[place] != edges
        return np.where(rare, 0.0, self.cost[place]), rare


def _score_texts(batches: Iterator[pa.RecordBatch], depth: int, shared: Broadcast):
    """Each text's sums over its common edges and words, and its other edges and words.

    ``shared`` holds :class:`CommonCosts`, the common words and how often each was learned.
    """
    common, words, learned = shared.value
    smoothed, known = np.append(np.log10(learned + 0.5), 0.0), np.append(learned > 0, False).astype(np.int64)
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        own, bounds = lowered_words(data, offsets, SPACED_BYTES)
        place = pc.fill_null(pc.index_in(own.dictionary, value_set=words), len(words)).to_numpy()[own.indices.to_numpy()]
        rare = np.flatnonzero(place == len(words))
        others = own.dictionary.take(own.indices.take(pa.array(rare))).cast(pa.binary())
        # Running sums of the costs, to take each text's from.
        total, rare_edges, rare_places, at = np.zeros(len(data) + len(rows) + 1), [], [], 0
        for edges, _ in context_edges(data, offsets, depth):
            total[at + 1 : at + 1 + len(edges)], is_rare = common.of(edges)
            rare_edges.append(edges[is_rare].astype(np.int64))
            rare_places.append(at + np.flatnonzero(is_rare))
            at += len(edges)
        np.cumsum(total, out=total)
        text_bounds = offsets + np.arange(len(offsets))
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"), rows.column("learn"), pa.array(np.diff(bounds) + 1), pa.array(segment_sums(known[place], bounds)),
                pa.array(segment_sums(smoothed[place], bounds)), pa.array(np.diff(total[text_bounds])),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), others),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(np.concatenate(rare_places), text_bounds), pa.int32()), pa.array(np.concatenate(rare_edges))),
            ],
            ["doc_id", "learn", "n_tokens", "known", "smoothed", "score", "others", "rare"],
        )


def _least_count(df: DataFrame, count: str, size: Column, limit: int) -> int:
    """The smallest power of two such that all rows with that ``count`` or more have a total ``size`` within ``limit``."""
    bins = df.groupBy(F.floor(F.log2(count)).cast("int").alias("power")).agg(F.sum(size).alias("size"))
    least, total = 62, 0
    for power, size in sorted(bins.collect(), reverse=True):  # at most 63 rows
        total += size
        if total > limit:
            break
        least = power
    return 1 << least


def score_texts(
    docs: DataFrame, learn: Column, depth: int = DEPTH, max_edges: int = MAX_EDGES, common_bytes: int = COMMON_BYTES
) -> DataFrame:
    """How probable every text is under a model learned from the rows where ``learn`` is true.

    Returns ``doc_id``, ``learned_from``, ``n_tokens`` (words and the end),
    ``n_known`` (those that the model has learned), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (that of the text's bytes and its end by the model). Words are
    runs without ASCII white space; A-Z are taken in lower case. NULL and empty
    texts are just the end. Rows with equal ``doc_id`` are texts of their own.
    Where nothing is learned, all bytes are equally probable. ``depth`` (up to
    6) is the longest context in bytes.
    """
    work = WorkTables(docs.sparkSession, "compression")
    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    counted = texts.mapInArrow(partial(_count_edges, depth=depth), "edge long, learned long, seen long")
    edges = work.save(counted.groupBy("edge").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")), "edges")
    # All edges from contexts of no byte and of one: at most 256 * 257.
    shorter = F.expr("explode(array(edge & 255L, (1L << 56) | (edge & 65535L)))")
    short = edges.where("learned > 0").select(shorter.alias("edge"), "learned").groupBy("edge").agg(F.sum("learned").alias("n")).toArrow()
    short_edges, short_counts = short["edge"].to_numpy().astype(np.uint64), short["n"].to_numpy()
    shards = max(3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), edges.count() // SHARD_EDGES)

    def edge_costs(table: pa.Table) -> pa.Table:
        return _edge_costs(table, depth, short_edges, short_counts)

    by_context = edges.groupBy(F.expr(f"pmod(hash((edge >> 8) & 65535L), {shards})"))
    costs = work.save(by_context.applyInArrow(edge_costs, "edge long, seen long, cost double"), "costs")
    work.drop("edges")
    frequent = costs.where(F.col("seen") >= _least_count(costs, "seen", F.lit(1), max_edges)).orderBy("edge").toArrow()
    common_edges = frequent["edge"].to_numpy().astype(np.uint64)
    common_costs = CommonCosts(common_edges, frequent["cost"].to_numpy(), _slots(common_edges, frequent["seen"].to_numpy()))

    counted = texts.mapInArrow(_count_words, "word binary, learned long, seen long")
    words = work.save(counted.groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")), "words")
    common = words.where(F.col("seen") >= _least_count(words, "seen", F.octet_length("word") + 24, common_bytes)).toArrow()
    # As a broadcast variable, a worker holds them once; in the function itself it would keep their pickled bytes too.
    shared = docs.sparkSession.sparkContext.broadcast(
        (common_costs, common["word"].combine_chunks().cast(pa.large_binary()), common["learned"].to_numpy())
    )
    score = partial(_score_texts, depth=depth, shared=shared)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"doc_id {kind}, learn boolean, n_tokens long, known long, smoothed double, score double, others array<binary>, rare array<long>")
    scored = work.save(scored.withColumn("row", F.monotonically_increasing_id()), "texts")
    shared.destroy()
    other = (
        scored.select("row", F.explode("others").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.count_if(F.col("learned") > 0).alias("known_2"), F.sum(F.log10(F.col("learned") + 0.5)).alias("smoothed_2"))
    )
    rare = scored.select("row", F.explode("rare").alias("edge")).join(costs, "edge").groupBy("row").agg(F.sum("cost").alias("score_2"))
    size = words.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("n"), F.count_if(F.col("learned") > 0).alias("kinds")).first()
    ends = scored.where("learn").count()
    tokens, kinds = size.n + ends, size.kinds + (ends > 0)
    smoothed = F.col("smoothed") + F.coalesce("smoothed_2", F.lit(0.0)) + float(np.log10(ends + 0.5))
    return work.finish(scored.join(other, "row", "left").join(rare, "row", "left").select(
        "doc_id", F.col("learn").alias("learned_from"), "n_tokens",
        (F.col("known") + F.coalesce("known_2", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (smoothed - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("score_2", F.lit(0.0))).alias("score"),
    ))
