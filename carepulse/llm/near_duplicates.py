"""Near-duplicate documents: an LSH forest of MinHash signatures, completed by an exact set join.

A signature holds the smallest hash of a document's word shingles under many
hash functions; two documents agree at each place with the probability of
their Jaccard similarity. Each tree of the forest sorts all signatures with
their places in another order. Similar documents then share a long beginning
and stand close together, so neighbours in the sorted orders are candidates.

Among many similar documents a pair may be close in no order, so an exact join
completes the search. With all shingles in one order, two similar sets share
several of their first ones. Each document's first shingles are therefore
compared with those of all others, which shows how many documents hold each. A
document that shares too few of them has no similar one. The others leave out
their most common ones, as many as still leave one in common with every similar
set. Each document is first compared with the most typical holder of each such
shingle, which joins the edits of one text; then all pairs that share one and
are still in different groups are compared. All candidates are confirmed on full
shingle sets, so the groups are those of a comparison of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import SMALL_BLOCK, text_blocks
from carepulse.llm.components import connected_components
from carepulse.llm.features import shingle_sets
from carepulse.session import WorkTables

SHINGLE_WORDS = 5
PLACES = 128
TREES = 12
NEIGHBOURS = 6
# Shingles are compared by so many bytes of their hashes; an accidental match only adds a pair to confirm.
KEY_BYTES = 5
# Bits that tell sets apart before their shingles are compared; a multiple of 64.
PARITIES = 1024
# Shingles that are compared in one task at a time.
SHARD_KEYS = 4_000_000
# Pairs up to this number are sent to every task (about 50 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Sets that one task compares with those of one document.
PARTNERS = 2_000

_SEEDS = np.random.default_rng(6).integers(1, 2**63, PLACES, dtype=np.uint64) | np.uint64(1)
ORDERS = [np.random.default_rng(100 + t).permutation(PLACES) for t in range(TREES)]


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``PLACES`` bytes for each non-empty set: the low byte of its smallest hash at each place."""
    full = np.diff(bounds) > 0
    out = np.empty((int(full.sum()), PLACES), np.uint8)
    starts = bounds[:-1][full]
    for k, seed in enumerate(_SEEDS if len(starts) else []):
        least = np.minimum.reduceat(sets * seed, starts)
        out[:, k] = (least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8)
    return out


def parities(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``PARITIES`` bits for each set, as integers: whether an odd number of its shingles fall on each.

    Two sets differ in at least as many shingles as bits.
    """
    place = sets * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    words = np.zeros((len(bounds) - 1) * (PARITIES // 64), np.uint64)
    own = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * (PARITIES // 64)
    np.bitwise_xor.at(words, own + (place // np.uint64(64) % np.uint64(PARITIES // 64)).astype(np.int64), np.uint64(1) << place % np.uint64(64))
    return words.view(np.int64)


def shared_at_least(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Similar sets share so many of their first shingles, or as many as the smaller of them says."""
    return np.minimum(-(-percent * size // 100), size // 5 + 1)


def first_length(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many first shingles of a set hold :func:`shared_at_least` of any set that is ``percent`` / 100 similar."""
    return size + (-percent * size // 100) + shared_at_least(size, percent)


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int):
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        sets, bounds = shingle_sets(data, offsets, width)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes > 0)
        signed: list[bytes | None] = [None] * len(sizes)
        digests: list[bytes | None] = [None] * len(sizes)
        firsts: list[bytes | None] = [None] * len(sizes)
        octets = memoryview(sets.tobytes())
        # Sets ascend by hash; their first shingles are told apart by other bits.
        keys = np.ascontiguousarray((sets * np.uint64(0x9E3779B97F4A7C15)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, -KEY_BYTES:])
        lengths = first_length(sizes, percent)
        for i, row in zip(full.tolist(), signatures(sets, bounds)):
            signed[i] = row.tobytes()
            digests[i] = hashlib.blake2b(octets[8 * bounds[i] : 8 * bounds[i + 1]], digest_size=16).digest()
            firsts[i] = keys[bounds[i] : bounds[i] + lengths[i]].tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), pa.array(signed, pa.binary()),
                pa.array(firsts, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (PARITIES // 64)), pa.array(parities(sets, bounds))),
            ],
            ["doc_id", "n_shingles", "set_digest", "signature", "firsts", "parities"],
        )


def _by_order(batches: Iterator[pa.RecordBatch]):
    """Each signature once for each tree, its places in that tree's order."""
    for batch in batches:
        places = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
        for tree, order in enumerate(ORDERS):
            rows = np.ascontiguousarray(places[:, order])
            keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PLACES), len(rows), [None, pa.py_buffer(rows)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), tree, np.int32)), keys.cast(pa.binary()), batch.column("doc_id")], ["tree", "key", "doc_id"]
            )


def candidate_pairs(keys: np.ndarray, ids: np.ndarray, least_equal: int) -> Iterator[np.ndarray]:
    """Pairs of ids that stand close in one sorted order and agree at ``least_equal`` places or more."""
    for d in range(1, min(NEIGHBOURS, len(keys) - 1) + 1):
        near = np.flatnonzero((keys[d:] == keys[:-d]).sum(axis=1, dtype=np.int32) >= least_equal)
        yield np.stack([ids[near], ids[near + d]], axis=1)


def _neighbours(batches: Iterator[pa.RecordBatch], least_equal: int):
    tail_keys, tail_ids, tail_tree = np.zeros((0, PLACES), np.uint8), np.zeros(0, np.int64), -1
    for batch in batches:
        trees = batch.column("tree").to_numpy()
        all_keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, PLACES)
        all_ids = batch.column("doc_id").to_numpy()
        found = []
        for tree in np.unique(trees).tolist():
            keys, ids = all_keys[trees == tree], all_ids[trees == tree]
            if tree == tail_tree:
                keys, ids = np.concatenate([tail_keys, keys]), np.concatenate([tail_ids, ids])
            found += candidate_pairs(keys, ids, least_equal)
            tail_keys, tail_ids, tail_tree = keys[-NEIGHBOURS:], ids[-NEIGHBOURS:], tree
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _by_shard(batches: Iterator[pa.RecordBatch], shards: int):
    """The first shingles of a batch's documents, and the documents, in one row for each shard."""
    for batch in batches:
        octets = np.frombuffer(b"".join(batch.column("firsts").to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        lengths = pc.binary_length(batch.column("firsts")).to_numpy() // KEY_BYTES
        shard = _keys(octets) % shards
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        octets, docs = octets[order], np.repeat(batch.column("doc_id").to_numpy(), lengths)[order].astype("<i8").view(np.uint8).reshape(-1, 8)
        pieces = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if a < b]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([i for i, _, _ in pieces], pa.int32()), pa.array([octets[a:b].tobytes() for _, a, b in pieces], pa.binary()),
                # All first bytes, then all second ones: most are equal and take little room when compressed.
                pa.array([docs[a:b].T.tobytes() for _, a, b in pieces], pa.binary()),
            ],
            ["shard", "keys", "docs"],
        )


def _keys(octets: np.ndarray) -> np.ndarray:
    """Rows of ``KEY_BYTES`` bytes as integers."""
    padded = np.zeros((len(octets), 8), np.uint8)
    padded[:, :KEY_BYTES] = octets
    return padded.view("<i8").reshape(-1)


def _held_by_several(table: pa.Table) -> pa.Table:
    """The shingles of a shard that more than one document holds, with their documents and the number of these."""
    keys = _keys(np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, KEY_BYTES))
    docs = [np.frombuffer(v, np.uint8).reshape(8, -1).T.reshape(-1).view("<i8") for v in table.column("docs").to_pylist()]
    order = np.argsort(keys)
    keys, docs = keys[order], np.concatenate(docs)[order]
    runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    holders = np.repeat(np.diff(runs), np.diff(runs))
    several = holders > 1
    return pa.table({"shingle": keys[several], "doc_id": docs[several], "holders": holders[several]})


def _sets(batches: Iterator[pa.RecordBatch], width: int):
    """The full shingle set of each text, in place of the text."""
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        sets, bounds = shingle_sets(data, offsets, width)
        octets = sets.tobytes()
        own = [octets[8 * a : 8 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield rows.drop_columns(["text"]).append_column("shingles", pa.array(own, pa.binary()))


def _confirm(batches: Iterator[pa.RecordBatch], percent: int):
    """Links between each head and those after it whose full sets are similar enough; rows are sorted, heads first."""
    head, a = -1, np.zeros(0, np.uint64)
    for batch in batches:
        linked = []
        for key, doc, shingles in zip(batch.column("head").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("shingles")):
            b = np.frombuffer(shingles.as_buffer(), np.uint64)
            if key == doc:
                head, a = key, b.copy()
                continue
            shared = len(np.intersect1d(a, b, assume_unique=True)) if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) else 0
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                linked.append((head, doc))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], ["a", "b"])


def confirm_pairs(texts: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """Of distinct pairs (``a`` < ``b``), those whose full shingle sets are similar enough.

    The sets of all partners of one document, the head ``a``, travel to it, so a
    pair costs one set. A head with many partners is sent to several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("parts"))
    heads = parts.select(F.col("a").alias("doc_id"), F.col("a").alias("head"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("after"))
    partners = pairs.join(parts, "a").select(
        F.col("b").alias("doc_id"), F.col("a").alias("head"), F.pmod(F.hash("b"), "parts").cast("int").alias("part"), F.lit(1).alias("after")
    )
    places = partners.union(heads)
    places = F.broadcast(places) if pairs.count() <= BROADCAST_IDS else places
    return (
        texts.join(places, "doc_id").select("doc_id", "head", "part", "after", "text")
        .mapInArrow(partial(_sets, width=width), "doc_id long, head long, part int, after int, shingles binary")
        .repartition("head", "part")
        .sortWithinPartitions("head", "part", "after")
        .mapInArrow(partial(_confirm, percent=percent), "a long, b long")
    )


def find_near_duplicates(docs: DataFrame, percent: int = 80, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns every document's ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that its links reach, itself included) and ``kept``,
    true for that document. ``doc_id`` is an integer and not repeated. Documents
    with equal sets are one in the search. NULL and empty texts, and texts of
    white space, have no shingles and no links.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sign = partial(_sign, width=width, percent=percent)
    signed = work.save(
        texts.mapInArrow(sign, "doc_id long, n_shingles long, set_digest binary, signature binary, firsts binary, parities array<long>"), "signatures"
    )
    sizes = work.save(signed.select("doc_id", "n_shingles", "set_digest", "parities"), "sizes")
    classes = sizes.where("set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    # Three standard deviations below the similarity asked for.
    share = percent / 100
    least_equal = int(PLACES * share - 3 * (PLACES * share * (1 - share)) ** 0.5)
    close = (
        firsts.select("doc_id", "signature")
        .mapInArrow(_by_order, "tree int, key binary, doc_id long")
        .repartitionByRange("tree", "key")
        .sortWithinPartitions("tree", "key", "doc_id")
        .mapInArrow(partial(_neighbours, least_equal=least_equal), "a long, b long")
    )
    keys = signed.agg(F.sum(F.octet_length("firsts"))).first()[0] or 0
    shards = max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), keys // KEY_BYTES // SHARD_KEYS)
    held = (
        firsts.select("doc_id", "firsts")
        .mapInArrow(partial(_by_shard, shards=shards), "shard int, keys binary, docs binary")
        .groupBy("shard")
        .applyInArrow(_held_by_several, "shingle long, doc_id long, holders long")
    )
    # The smallest set that is similar to one of n shingles has ceil(percent * n / 100); fewer shingles than it shares may be left out.
    least = f"cast(ceil({percent} * n_shingles / 100) as long)"
    spared = F.expr(f"least(cast(ceil({percent} * {least} / 100) as long), {least} div 5 + 1) - 1")
    shared = work.save(
        held.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("held"), F.sum("holders").alias("met"))
        .join(sizes.select("doc_id", "n_shingles"), "doc_id")
        .where(F.size("held") > spared)
        .select("doc_id", F.col("n_shingles").alias("n"), (F.col("met") / F.col("n_shingles")).alias("typical"), F.explode(F.slice("held", 1, F.size("held") - spared.cast("int"))).alias("one"))
        .select("one.shingle", "doc_id", "n", "typical"),
        "shared",
    )

    def may_be_similar(n: str, other_n: str) -> str:
        return f"100 * least({n}, {other_n}) >= {percent} * greatest({n}, {other_n})"

    heads = shared.groupBy("shingle").agg(F.max_by(F.struct("doc_id", "n"), F.struct("typical", "doc_id")).alias("head"), F.count("*").alias("holders")).where("holders > 1")
    with_head = (
        shared.join(heads, "shingle")
        .where(F.expr("doc_id <> head.doc_id and " + may_be_similar("n", "head.n")))
        .select(F.least("doc_id", "head.doc_id").alias("a"), F.greatest("doc_id", "head.doc_id").alias("b"))
    )

    # The partner that a document meets most often joins most groups; then only pairs between different groups are left to confirm.
    candidates = work.save(close.union(with_head).groupBy("a", "b").agg(F.count("*").alias("meetings")), "candidates")
    work.drop("signatures")
    nearest = work.save(candidates.groupBy("b").agg(F.max_by("a", F.struct("meetings", -F.col("a"))).alias("a")).select("a", "b"), "nearest")
    links = work.save(confirm_pairs(texts, nearest, percent, width), "nearest_links")

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """The pairs whose documents are in different groups."""
        for side in ("a", "b"):
            pairs = pairs.join(groups.select(F.col("id").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
        return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")

    others = work.save(apart(candidates, connected_components(links)), "other_pairs")
    work.drop("candidates", "nearest")
    links = work.save(links.union(confirm_pairs(texts, others, percent, width)), "first_links")
    groups = connected_components(links)
    grouped = shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "shingle", "doc_id", "n", F.coalesce("component", "doc_id").alias("own")
    )
    mixed = grouped.groupBy("shingle").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("shingle")
    mixed_rows = work.save(grouped.join(mixed, "shingle").join(sizes.select("doc_id", "parities"), "doc_id"), "mixed")
    work.drop("shared")
    # Similar sets share percent / (100 + percent) of both sizes together; the rest bounds in how many shingles they differ.
    different = " + ".join(f"bit_count(s.parities[{i}] ^ t.parities[{i}])" for i in range(PARITIES // 64))
    rest = mixed_rows.alias("s").join(
        mixed_rows.alias("t"),
        F.expr(
            f"s.shingle = t.shingle and s.own < t.own and {may_be_similar('s.n', 't.n')} and {100 + percent} * ({different}) <= {100 - percent} * (s.n + t.n)"
        ),
    ).select(F.least("s.doc_id", "t.doc_id").alias("a"), F.greatest("s.doc_id", "t.doc_id").alias("b"))
    more = work.save(confirm_pairs(texts, work.save(rest.distinct(), "rest"), percent, width), "more_links")
    reached = groups if more.isEmpty() else connected_components(links.union(more))
    reached = reached.select(F.col("id").alias("first_id"), "component")
    component = F.coalesce("component", "first_id", "doc_id")
    return work.finish(
        sizes.join(classes, "set_digest", "left")
        .join(reached, "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
