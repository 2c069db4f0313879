"""Token ids of a corpus in compressed bit- or byte-plane files.

The archive is a Parquet table whose rows are segments: runs of whole
documents in ascending ``doc_id`` order. Within a segment the ids are cut into
blocks of fixed size; each block is transposed into planes (the first bytes of
all its ids, then the second bytes, ...), which puts the almost constant high
bytes together, and every plane is compressed alone with zstandard. The
segment's chunk index ``plane_ends`` holds where each plane of each block ends,
so a reader can fetch any block without the others.

Parquet rows give the archive what plain files lack: any store that Spark can
write, and commits that survive lost executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.blocks import text_blocks
from carepulse.llm.tokens import encoder

BLOCK_IDS = 1 << 15
ARCHIVE_SCHEMA = (
    "part int, segment int, n_ids long, plane_bits int, doc_ids array<long>, doc_n_ids array<long>, "
    "plane_ends array<long>, planes binary"
)


def to_planes(block: np.ndarray, plane_bits: int) -> list[bytes]:
    """The bit planes (``plane_bits`` 1) or byte planes (8) of little-endian unsigned 32-bit ids."""
    octets = block.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [p.tobytes() for p in octets.T]
    bits = np.unpackbits(octets, axis=1, bitorder="little")
    return [np.packbits(p, bitorder="little").tobytes() for p in bits.T]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The ids that ``to_planes`` transposed."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if plane_bits == 1:
        bits = np.unpackbits(table, axis=1, count=n_ids, bitorder="little")
        table = np.packbits(bits, axis=0, bitorder="little")
    return np.ascontiguousarray(table.T).view("<u4").reshape(-1)


def _write_segments(batches: Iterator[pa.RecordBatch], path: str, end_id: int, plane_bits: int, level: int):
    import zstandard

    pack = zstandard.ZstdCompressor(level=level)
    part, segment = TaskContext.get().partitionId(), 0
    for rows, data, offsets in text_blocks(batches):
        ids, bounds = encoder(path).encode(data, offsets)
        ids = np.insert(ids, bounds[1:], np.uint32(end_id))
        planes = [
            pack.compress(p) for i in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[i : i + BLOCK_IDS], plane_bits)
        ]
        columns = {
            "part": [part], "segment": [segment], "n_ids": [len(ids)], "plane_bits": [plane_bits],
            "doc_ids": [rows.column("doc_id").to_pylist()], "doc_n_ids": [np.diff(bounds) + 1],
            "plane_ends": [np.cumsum([len(p) for p in planes])], "planes": [b"".join(planes)],
        }
        yield pa.RecordBatch.from_pydict(columns, schema=_ARROW)
        segment += 1


_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("plane_bits", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_n_ids", pa.list_(pa.int64())),
    ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary()),
])


def write_token_archive(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, plane_bits: int = 8, level: int = 1
) -> None:
    """Encode every text and write the ids, each document ended by ``end_id``, to a new archive at ``path``.

    Documents are written in ascending ``doc_id`` order. A NULL or empty text
    is just its end id. Rows that share a ``doc_id`` stay neighbours, in text
    order. An empty table gives an archive without rows.
    """
    encode = partial(_write_segments, path=tokenizer, end_id=end_id, plane_bits=plane_bits, level=level)
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, ARCHIVE_SCHEMA)
        .write.option("compression", "uncompressed")
        .parquet(path)
    )


def _read_segments(batches: Iterator[pa.RecordBatch], per_document: Callable[[np.ndarray], object]):
    import zstandard

    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in batch.to_pylist():
            each = 32 // row["plane_bits"]
            ends = [0, *row["plane_ends"]]
            planes = [unpack.decompress(row["planes"][a:b]) for a, b in zip(ends, ends[1:])]
            blocks = [
                from_planes(planes[i : i + each], min(BLOCK_IDS, row["n_ids"] - i // each * BLOCK_IDS), row["plane_bits"])
                for i in range(0, len(planes), each)
            ]
            ids = np.concatenate(blocks)
            sizes = np.array(row["doc_n_ids"], np.int64)
            starts = np.cumsum(sizes) - sizes
            values = [per_document(ids[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(sizes), pa.array(values)],
                ["doc_id", "start", "n_tokens", "value"],
            )


def _id_list(ids: np.ndarray) -> list[int]:
    return ids.tolist()


def ids_crc32(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def read_token_archive(
    spark: SparkSession, path: str, per_document: Callable[[np.ndarray], object] = _id_list, value_type: str = "array<long>"
) -> DataFrame:
    """Read an archive back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``value``.

    ``value`` is what ``per_document`` makes of a document's ids, end id
    included; by default the ids themselves.
    """
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    # One row for each file part, so the running total is over a tiny table.
    totals = archive.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        archive.select("part", "segment", "n_ids")
        .withColumn("within", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(bases, "part")
        .select("part", "segment", (F.col("base") + F.col("within")).alias("before"))
    )
    return archive.join(places, ["part", "segment"]).mapInArrow(
        partial(_read_segments, per_document=per_document),
        f"doc_id long, start long, n_tokens long, value {value_type}",
    )
