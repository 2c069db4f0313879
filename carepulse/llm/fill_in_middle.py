"""Fill-in-the-middle training text: a document's middle moved behind its prefix and suffix.

A text is cut into units, each a word with the white space before it, so the
moved part never begins or ends inside a word. The cuts and the form are drawn
from a hash of the seed and ``doc_id``: they stay the same on every run and on
any number of machines. Batches are transformed by Arrow's own functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import text_blocks

UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
# No UTF-8 text holds this byte.
CUT = b"\xff"
MARKERS = ("<P>", "<S>", "<M>")
SEED = 42
# Percentages: of documents that are rearranged, and of those the ones whose suffix comes first.
REARRANGED = 50
SUFFIX_FIRST = 80


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th of the 32-bit numbers drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def _joined(units: pa.Array, parents: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen units of each text in one piece."""
    ends = np.cumsum(np.bincount(parents[chosen], minlength=texts))
    lists = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))


def _rearrange(batches: Iterator[pa.RecordBatch], markers: tuple[str, str, str], rearranged: int, suffix_first: int):
    prefix_mark, suffix_mark, middle_mark = (pa.scalar(m.encode(), pa.large_binary()) for m in markers)
    nothing = pa.scalar(b"", pa.large_binary())
    for rows, _, _ in text_blocks(batches):
        text = pc.fill_null(rows.column("text"), "").cast(pa.large_binary())
        # Every unit ends in a cut, so the last piece of each list is empty.
        lists = pc.split_pattern(pc.replace_substring_regex(text, pattern=UNIT, replacement=rb"\0" + CUT), pattern=CUT)
        n = pc.list_value_length(lists).to_numpy() - 1
        parents = pc.list_parent_indices(lists).to_numpy()
        units = pc.list_flatten(lists)
        ordinal = np.arange(len(parents)) - np.repeat(np.cumsum(n + 1) - (n + 1), n + 1)
        h1, h2, h3, h4 = (rows.column(f"h{i}").to_numpy() for i in range(1, 5))
        first, second = np.minimum(h1 % (n + 1), h2 % (n + 1)), np.maximum(h1 % (n + 1), h2 % (n + 1))
        prefix = _joined(units, parents, ordinal < first[parents], len(rows))
        middle = _joined(units, parents, (ordinal >= first[parents]) & (ordinal < second[parents]), len(rows))
        suffix = _joined(units, parents, ordinal >= second[parents], len(rows))

        marked = np.zeros(len(rows), bool)
        for m in markers:
            marked |= pc.match_substring(text, m.encode()).to_numpy(zero_copy_only=False)
        plain = pa.array((n == 0) | marked | (h3 % 100 >= rearranged))
        spm = pa.array(h4 % 100 < suffix_first)
        output = pc.if_else(plain, text, pc.if_else(
            spm,
            pc.binary_join_element_wise(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle, nothing),
            pc.binary_join_element_wise(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle, nothing),
        ))
        none = pa.scalar(None, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"), pa.array(n, pa.int64()), pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
                *[pc.if_else(plain, none, pc.utf8_length(part.cast(pa.large_string())).cast(pa.int64())) for part in (prefix, middle)],
                output.cast(pa.large_string()).cast(pa.string()),
            ],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def _check(markers: tuple[str, str, str]) -> None:
    """Markers can be told from text only if none can begin inside another."""
    for a in markers:
        for b in markers:
            inside = a != b and a in b
            if not a or inside or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)) + (a != b))):
                raise ValueError(f"ambiguous markers: {a!r}, {b!r}")


def fill_in_middle(
    docs: DataFrame, markers: tuple[str, str, str] = MARKERS, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Rearrange ``rearranged`` % of all texts: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``markers`` go before the prefix, the suffix and the middle. ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for a text left as it is; then the two lengths are NULL. A text
    that holds a marker stays plain, so :func:`restore_text` is exact. NULL and
    empty texts are plain and give an empty ``output``; one of white space is a
    single unit. Rows with equal ``doc_id`` draw the same numbers.
    """
    _check(markers)
    kind = docs.schema["doc_id"].dataType.simpleString()
    drawn = docs.select("doc_id", "text", *[_draw(i, seed).alias(f"h{i}") for i in range(1, 5)])
    work = partial(_rearrange, markers=markers, rearranged=rearranged, suffix_first=suffix_first)
    return drawn.mapInArrow(work, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The exact text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    second, third, middle = parts[1], parts[2], parts[3]
    return F.when(form == "plain", output).when(form == "psm", F.concat(second, middle, third)).otherwise(F.concat(third, middle, second))
