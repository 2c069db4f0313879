"""Document fingerprints as Merkle trees over sections, paragraphs and groups of words.

Equal texts have equal roots. Where two texts differ, so do the hashes on the
branch to the edit and no others, so comparing trees from the root down finds
what was edited without the texts.

A fingerprint is one string: the root, a colon, and the hashes of the lowest
level, with ``;`` between sections (parted by blank lines) and ``,`` between
paragraphs (lines). A leaf is a group of up to eight words of a paragraph, so
an edit in a long paragraph does not hide what stayed.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to eight words with the white space around them; every character is in one group.
WORD_GROUPS = r"\s*+(?:\S++\s*+){1,8}+|\s++"
LEAF_DIGITS = 8


def branches(text: Column) -> Column:
    """For each section an array of paragraphs, each the joined hashes of its groups of words."""

    def paragraph(line: Column) -> Column:
        groups = F.regexp_extract_all(line, F.lit(WORD_GROUPS), F.lit(0))
        return F.array_join(F.transform(groups, lambda g: F.substring(F.md5(g), 1, LEAF_DIGITS)), "")

    sections = F.split(F.coalesce(text, F.lit("")), r"\n[^\S\n]*\n")
    return F.transform(sections, lambda s: F.transform(F.split(s, "\n"), paragraph))


def fingerprint(tree: Column) -> Column:
    """The fingerprint string of a text's branches: each node hashes its children, up to the root."""
    section_hashes = F.transform(tree, lambda s: F.md5(F.array_join(F.transform(s, lambda p: F.md5(p)), ",")))
    below = F.array_join(F.transform(tree, lambda s: F.array_join(s, ",")), ";")
    return F.concat(F.md5(F.array_join(section_hashes, ";")), F.lit(":"), below)


def root(print_: Column) -> Column:
    return F.substring_index(print_, ":", 1)


def leaves(print_: Column) -> Column:
    """The distinct leaf hashes of a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit("[0-9a-f]{%d}" % LEAF_DIGITS), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal leaves in the larger of two fingerprints; 1 for equal roots."""
    shared = F.size(F.array_intersect(leaves(a), leaves(b)))
    most = F.greatest(F.size(leaves(a)), F.size(leaves(b)), F.lit(1))
    return F.when(root(a) == root(b), 1.0).otherwise(shared / most)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Where two fingerprints differ: 0-based (section, paragraph) places of ``a`` whose branch is not the same in ``b``."""
    ours, theirs = (F.split(F.substring_index(x, ":", -1), ";") for x in (a, b))

    def differing(section: Column, i: Column) -> Column:
        own, other = F.split(section, ","), F.split(F.coalesce(F.get(theirs, i), F.lit("-")), ",")
        places = F.transform(own, lambda p, j: F.when(p.eqNullSafe(F.get(other, j)), None).otherwise(F.struct(i.alias("section"), j.alias("paragraph"))))
        return F.array_compact(places)

    return F.when(root(a) == root(b), F.array()).otherwise(F.flatten(F.transform(ours, differing)))


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """Add ``next_text``: the text of the next document in ascending ``doc_id``, after the last one that of the first.

    The order is cut into ranges of about equal size at quantiles. Each range
    looks ahead by itself; its last document gets the first text of the next
    range from a table with one row for each range.
    """
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    splits = [float("-inf"), *cuts, float("inf")]
    keyed = docs.withColumn("_id", F.col("doc_id").cast("double"))
    ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="_range").transform(keyed) if cuts else keyed.withColumn("_range", F.lit(0.0))
    order = Window.partitionBy("_range").orderBy("doc_id", "text")
    firsts = ranged.groupBy("_range").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    by_range = Window.orderBy("_range")
    following = firsts.select(
        "_range",
        F.coalesce(F.lead("first").over(by_range), F.first("first").over(by_range))["text"].alias("_following"),
    )
    return (
        ranged.withColumn("_ahead", F.lead(F.struct("text")).over(order))
        .join(following, "_range")
        .withColumn("next_text", F.when(F.col("_ahead").isNull(), F.col("_following")).otherwise(F.col("_ahead")["text"]))
        .drop("_id", "_range", "_ahead", "_following")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Every text's ``fingerprint``: ``doc_id``, ``n_chars``, ``fingerprint``. NULL texts count as empty ones."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"), fingerprint(branches(text)).alias("fingerprint"))
