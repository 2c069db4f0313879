"""Corpus operators applied to the tables under a folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import compression, decontamination, fill_in_middle, language, lexical_search, licences as licence_lookup, merkle, near_duplicates as near, packing, passages, token_archive, token_counts, toxicity
from carepulse.llm.tokens import tokenizer_path
from carepulse.session import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labelled ones."""
    docs, held_out = _table(spark, root, "documents"), _fold("doc_id", 3) == 1
    model = toxicity.train_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= toxicity.REJECT_SCORE).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "passages")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds."""
    docs, held_out = _table(spark, root, "documents"), _fold("doc_id", 5) == 0
    predicted = language.predict_language(docs, language.train_language(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and words of every document under the unigram model."""
    return token_counts.count_tokens(_table(spark, root, "documents"), token_counts.vocabulary_path())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_sequences(_table(spark, root, "documents"), tokenizer_path())


def archived_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all token ids as compressed planes and read them back: place, number and checksum by document."""
    path = run_folder(spark, "token_archive")
    token_archive.write_token_archive(_table(spark, root, "documents"), path, tokenizer_path())
    return token_archive.read_token_archive(spark, path, token_archive.ids_crc32, "long").withColumnRenamed("value", "ids_crc32")


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return licence_lookup.scan_licences(_table(spark, root, "documents"), licence_lookup.known_licences(spark))


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, held against an edit of its second half and against the next document.

    The edited text ends in the beginning of the next document, in ascending
    ``doc_id``, in place of its own second half.
    """
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left("next_text", half))
    prints = merkle.with_next_text(docs, ranges).select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        *[merkle.fingerprint(merkle.branches(x)).alias(name) for x, name in (
            (F.col("text"), "fingerprint"), (edited, "edited_fingerprint"), (F.col("next_text"), "next_fingerprint"))],
    )
    own = F.col("fingerprint")
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        merkle.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        merkle.likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, directly or through others."""
    return near.find_near_duplicates(_table(spark, root, "documents"), percent=85)


def contaminated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that earlier documents have."""
    cut = passages.remove_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearranged_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document made ready for fill-in-the-middle training, and the checksum of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, root, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best by their terms."""
    return lexical_search.search_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well every document is predicted by a byte model learned from four of five folds."""
    held_out = _fold("doc_id", 5) == 1
    scored = compression.score_texts(_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
