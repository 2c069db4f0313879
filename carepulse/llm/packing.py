"""Packing tokenized documents into sequences of fixed length with little padding.

The lengths of all pieces form a histogram with at most ``capacity`` entries,
whatever the size of the corpus. Packing it is the cutting-stock problem: use
as few sequences as possible, each filled by a pattern of lengths. Its linear
program has a variable for every pattern, so patterns are generated by
multiplicative weights: lengths that patterns found so far cover too little
gain price, and a knapsack dynamic program finds the pattern of highest total
price. Their average solves the program in fractions. It is rounded down to
whole numbers of copies, and what is left over is packed by best fit, again on
counts of equal lengths. Should best fit alone need fewer sequences, its
patterns are used. Only the histogram and
the finished patterns pass through the driver; pieces get their places in
parallel from their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.blocks import text_blocks
from carepulse.llm.tokens import encoder
from carepulse.session import run_folder

# Workers keep their distinct pieces of text between stages; fewer leave more memory to the others.
REMEMBERED = 200_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, nth long"
ROUNDS = 700
# How fast a length gets cheaper as its demand is covered.
RATE = 0.3
# How much dearer long pieces are for their length: they fit fewer places, so short ones are left for the gaps.
LONGER = 0.3


def best_pattern(price: np.ndarray, capacity: int) -> np.ndarray:
    """The lengths, with repeats, of highest total price that fit into ``capacity``.

    ``price[n]`` is the price of length n (index 0 unused); lengths to leave
    out have price 0. This is the unbounded knapsack, solved by dynamic
    programming over the room used.
    """
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1] + price[1 : room + 1]
        k = int(values.argmax())
        best[room], last[room] = values[k], k + 1
    taken, room = [], capacity
    while room > 0:
        if price[last[room]] > 0:  # else that room stays empty
            taken.append(int(last[room]))
        room -= last[room]
    return np.array(taken, np.int64)


def fractional_solution(counts: np.ndarray, capacity: int, rounds: int = ROUNDS, rate: float = RATE) -> list[tuple[np.ndarray, float]]:
    """Patterns with their fractional numbers of copies: the configuration linear program by multiplicative weights.

    Every round finds the pattern of highest total price and gives it an equal
    part of the sequences that the tokens fill. A length's price falls by
    ``exp(-rate * share)`` with the share of its demand that patterns have
    covered so far; demands stay whole throughout. The average over all rounds
    is the solution.
    """
    lengths = np.arange(capacity + 1)
    base = np.where(counts > 0, lengths * (1 + LONGER * lengths / capacity), 0.0)
    part = float((counts * lengths).sum()) / capacity / rounds
    covered = np.zeros(capacity + 1)
    copies: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(rounds if part else 0):
        pattern = best_pattern(base * np.exp(-rate * covered), capacity)
        covered += np.bincount(pattern, minlength=capacity + 1) * part / np.maximum(counts, 1)
        copies[tuple(pattern.tolist())] += part
    return [(np.array(pattern, np.int64), n) for pattern, n in copies.items()]


def rounded_patterns(counts: np.ndarray, capacity: int) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
    """The fractional solution rounded down to whole copies that the counts allow, and the counts that it leaves."""
    left = counts.astype(np.int64).copy()
    chosen = []
    for pattern, copies in sorted(fractional_solution(counts, capacity), key=lambda found: -found[1]):
        used = np.bincount(pattern, minlength=capacity + 1)
        parts = used > 0
        whole = min(int(copies), int((left[parts] // used[parts]).min()))
        if whole:
            chosen.append((pattern, whole))
            left -= used * whole
    return chosen, left


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Best-fit decreasing on counts: equal sequences are kept once with their number."""
    rooms: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in range(capacity, 0, -1):
        todo = int(counts[length])
        while todo:
            room = min((r for r, held in rooms.items() if r >= length and held), default=None)
            if room is None:
                each = capacity // length
                full, rest = divmod(todo, each)
                for n, copies in ((each, full), (rest, min(rest, 1))):
                    if copies:
                        key = (length,) * n
                        group = rooms[capacity - n * length]
                        group[key] = group.get(key, 0) + copies
                todo = 0
            else:
                key, held = rooms[room].popitem()
                moved = min(held, todo)
                if held > moved:
                    rooms[room][key] = held - moved
                longer, group = (*key, length), rooms[room - length]
                group[longer] = group.get(longer, 0) + moved
                todo -= moved
    return [(np.array(key, np.int64), copies) for group in rooms.values() for key, copies in group.items()]


def chosen_patterns(counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and their copies that hold all pieces, in no more sequences than best fit needs."""
    rounded, left = rounded_patterns(counts, capacity)
    solutions = [[*rounded, *best_fit(left, capacity)], best_fit(counts, capacity)]
    return min(solutions, key=lambda patterns: sum(copies for _, copies in patterns))


def plan_sequences(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go.

    Each entry covers ``copies`` consecutive ranks among the pieces of one
    length: they go to consecutive sequences from ``sequence`` on, all at
    ``offset``. Entries are sorted by length and first rank.
    """
    entries, sequence = [], 0
    rank = np.zeros(capacity + 1, np.int64)
    for pattern, copies in chosen_patterns(counts, capacity):
        offset = 0
        for length in pattern.tolist():
            entries.append((length, int(rank[length]), sequence, offset))
            rank[length] += copies
            offset += length
        sequence += copies
    table = np.array(sorted(entries), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def _cut(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int):
    task = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for rows, data, offsets in text_blocks(batches):
        ids, bounds = encoder(path, REMEMBERED).encode(data, offsets)
        ids = np.insert(ids, bounds[1:], np.uint32(end_id))
        bounds = bounds + np.arange(len(bounds))
        sizes = np.diff(bounds)
        # Whole pieces come last, so only a document's first piece can be shorter.
        pieces = -(-sizes // capacity)
        first = sizes - (pieces - 1) * capacity
        doc = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
        length = np.where(piece == 0, first[doc], capacity)
        order = np.argsort(length, kind="stable")
        by_length = np.bincount(length, minlength=capacity + 1)
        nth = np.empty(len(doc), np.int64)
        nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(by_length) - by_length, by_length)
        nth += seen[length]
        seen += by_length
        octets = memoryview(ids.astype("<u4").tobytes())
        at = (bounds[doc] + start) * 4
        crc = [zlib.crc32(octets[a : a + n]) for a, n in zip(at.tolist(), (length * 4).tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()),
                pa.array(crc, pa.int64()), pa.array(np.full(len(doc), task), pa.int32()), pa.array(nth),
            ],
            ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
        )


def _place(batches: Iterator[pa.RecordBatch], plan: dict[str, np.ndarray]):
    wide = np.int64(1) << 44  # ranks stay below this
    keys = plan["length"] * wide + plan["rank"]
    for batch in batches:
        length = batch.column("length").to_numpy().astype(np.int64)
        rank = batch.column("rank").to_numpy()
        entry = np.searchsorted(keys, length * wide + rank, side="right") - 1
        sequence = plan["sequence"][entry] + rank - plan["rank"][entry]
        kept = [batch.column(c) for c in ("doc_id", "piece", "start")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(length), batch.column("ids_crc32"), pa.array(sequence), pa.array(plan["offset"][entry])],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
        )


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document's ids, ended by ``end_id``, in sequences of at most ``capacity`` ids.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents longer than a sequence are cut, and only their
    first piece may be shorter than a sequence. A NULL or empty text is a piece
    of one id; repeated rows are packed as often as they occur; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(partial(_cut, path=tokenizer, end_id=end_id, capacity=capacity), PIECE_SCHEMA)
        .write.parquet(folder)
    )
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(folder)
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # at most ``capacity`` rows
        counts[row.length] = row.pieces
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.drop("task", "nth", "before").mapInArrow(
        partial(_place, plan=plan_sequences(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
