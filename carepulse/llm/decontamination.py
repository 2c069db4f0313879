"""Finding benchmark items inside documents, so they can be kept out of training data.

Every place in a document where a word shingle of the benchmark occurs gives a
window as long as the item it belongs to. Windows and items get 64-bit SimHash
fingerprints. To find all pairs within a Hamming radius, fingerprints are cut
into blocks: when two differ in at most ``RADIUS`` bits, some block differs in
one bit or none, so items are indexed under each block's value and its one-bit
neighbours. Pairs are confirmed by the weighted similarity of their shingles.
Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.session import run_folder

SHINGLE_WORDS = 5
BLOCKS = 8
RADIUS = 2 * BLOCKS - 1
# Benchmark shingles up to this number are sent to every task (about 32 MB).
BROADCAST_SHINGLES = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_at(words: Column, at: Column) -> Column:
    """Hash of the shingle that begins at a 0-based place; in a shorter text, of what there is."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE_WORDS)])


def shingles(words: Column) -> Column:
    """The distinct shingles with their weight, the number of their letters: common words are short and say little."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    weight = lambda at: F.length(F.array_join(F.slice(words, at + 1, SHINGLE_WORDS), ""))
    return F.array_distinct(F.transform(places, lambda at: F.struct(shingle_at(words, at).alias("hash"), weight(at).alias("weight"))))


def simhash(shingled: Column) -> Column:
    """64 bits, each set where the shingles with that bit set outweigh the others."""
    total = lambda parts: F.aggregate(parts, F.lit(0), lambda sum_, s: sum_ + s["weight"])
    bit = lambda value, b: F.call_function("shiftright", value, b).bitwiseAND(F.lit(1).cast("long"))

    def with_bit(print_: Column, b: Column) -> Column:
        heavy = 2 * total(F.filter(shingled, lambda s: bit(s["hash"], b) == 1)) > total(shingled)
        return print_.bitwiseOR(F.when(heavy, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def block_keys(print_: Column, flips: list[int]) -> Column:
    """The value of each block with each of the given bit patterns flipped, marked with the block's number."""
    width = 64 // BLOCKS
    value = lambda k: F.shiftrightunsigned(print_, width * k).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
    return F.array(*[value(k).bitwiseXOR(F.lit(flip).cast("long")) + (k << width) for k in range(BLOCKS) for flip in flips])


def similarity(a: Column, b: Column) -> Column:
    """Weight of the common shingles over the weight of all."""
    total = lambda parts: F.aggregate(parts, F.lit(0), lambda sum_, s: sum_ + s["weight"])
    return total(F.array_intersect(a, b)) / total(F.array_union(a, b))


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``start_word``, ``n_words``, ``similarity``.

    One row for each document and item with a window of at least ``threshold``
    similarity, giving the most similar one. Case, punctuation and white space
    do not count. Items of fewer than five words must be the document's whole
    text. NULL texts and texts without words match nothing; repeated items are
    found under each of their ids, and repeated documents once.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")

    def saved(df: DataFrame, name: str) -> DataFrame:
        """Fingerprints and shingles computed once: the planner would repeat them in every filter that it derives."""
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    items = saved(
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.size("words").alias("n_words"), "words", shingles(F.col("words")).alias("item_shingles"))
        .withColumn("item_print", simhash(F.col("item_shingles"))),
        "items",
    )
    anchors = (
        items.select("words", "n_words", F.posexplode("words").alias("place", "_word"))
        .where(f"place <= greatest(n_words - {SHINGLE_WORDS}, 0)")
        .select(shingle_at(F.col("words"), F.col("place")).alias("hash"), "place", "n_words")
        .distinct()
    )
    anchors = F.broadcast(anchors) if anchors.count() <= BROADCAST_SHINGLES else anchors
    # The array stays beside its exploded places within one generated function, so it is never copied.
    at = F.col("at")
    found = (
        docs.select("doc_id", words_of(F.col("text")).alias("words"))
        .select("doc_id", "words", F.posexplode_outer("words").alias("at", "_word"))
        .where((at <= F.size("words") - SHINGLE_WORDS) | (at == 0))
        .select("doc_id", "words", "at", shingle_at(F.col("words"), at).alias("hash"))
        .join(anchors, "hash")
        .withColumn("start_word", F.greatest(at - F.col("place"), F.lit(0)))
        .select("doc_id", "start_word", "n_words", F.slice("words", F.col("start_word") + 1, F.col("n_words")).alias("window"))
        .distinct()
    )
    shingled = found.select("doc_id", "start_word", "n_words", shingles(F.col("window")).alias("window_shingles"))
    windows = saved(shingled.withColumn("window_print", simhash(F.col("window_shingles"))), "windows")
    indexed = items.select(
        "item_id", "n_words", "item_shingles", "item_print",
        F.explode(block_keys(F.col("item_print"), [0, *(1 << i for i in range(64 // BLOCKS))])).alias("key"),
    )
    close = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return (
        windows.withColumn("key", F.explode(F.array_distinct(block_keys(F.col("window_print"), [0]))))
        .join(indexed, ["n_words", "key"])
        .where(close)
        .select("doc_id", "item_id", "start_word", "n_words", similarity(F.col("window_shingles"), F.col("item_shingles")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "n_words")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.n_words", "best.similarity")
    )
