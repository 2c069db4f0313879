"""Rearranged texts against a plain version of the same rules (texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carepulse.llm.fill_in_middle import fill_in_middle, restore_text
from tests.llm.conftest import ODD_TEXTS

UNITS = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def rearranged(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_by_the_rules_and_restored(documents):
    draw = random.Random(1)
    letters = ["a", "é", "中", "🙂", " ", "\n", "\x0b", "\xa0", "\u2028", "<", "P", "S>", ">", "\x00", "\\0", "$1", "<M"]
    texts = ODD_TEXTS + ["".join(draw.choice(letters) for _ in range(draw.randrange(40))) for _ in range(600)]
    texts += ["a <P> b", "<S>", "<M>x", "tail <", " \t", "\r\n\r\n"] * 5
    made = fill_in_middle(documents(texts)).withColumn("restored", restore_text(F.col("output"), F.col("form")))
    rows = {r.doc_id: tuple(r)[1:] for r in made.collect()}
    assert rows == {i: (*rearranged(i, t), t or "") for i, t in enumerate(texts)}
    assert {r[1] for r in rows.values()} == {"plain", "spm", "psm"}


def test_other_markers_and_shares(documents):
    marks = ("<|pre.|>", "<|suf.|>", "<|mid.|>")
    texts = [f"one two three {i}" for i in range(50)]
    made = fill_in_middle(documents(texts), marks, seed=7, rearranged=100, suffix_first=0)
    rows = made.select("doc_id", "form", "output", restore_text(F.col("output"), F.col("form"), marks).alias("restored")).collect()
    assert {r.form for r in rows} == {"psm"} and all(r.output.startswith(marks[0]) for r in rows)
    assert {r.doc_id: r.restored for r in rows} == dict(enumerate(texts))


def test_empty_table_missing_ids_and_ambiguous_markers(spark, documents):
    assert fill_in_middle(documents([])).count() == 0
    same = spark.createDataFrame([(None, "a b"), (3, "a b c d"), (3, "a b c d")], "doc_id int, text string")
    rows = fill_in_middle(same).collect()
    assert len(rows) == 3 and len({tuple(r) for r in rows}) == 2
    for marks in (("<P>", "<P", "<M>"), ("aa", "b", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            fill_in_middle(same, marks)
