"""Filters, fingerprints and duplicates against brute force (texts are made up for the tests)."""

from __future__ import annotations

import random
import textwrap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from carepulse.llm import decontamination, language, licences, merkle, near_duplicates, toxicity
from carepulse.llm.components import connected_components
from carepulse.llm.suffixes import common_prefixes, suffix_array
from tests.llm.conftest import ODD_TEXTS

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "ve", "dar", "pin", "go"]


def sentence(draw, n):
    return " ".join("".join(draw.choice(SYLLABLES) for _ in range(draw.randrange(1, 4))) for _ in range(n))


def test_suffix_array_and_prefixes_of_small_texts():
    draw = np.random.default_rng(0)
    for _ in range(400):
        text = draw.integers(0, draw.integers(1, 5), draw.integers(0, 70)).astype(np.uint8)
        octets, array = text.tobytes(), suffix_array(text)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: octets[i:])
        shared = common_prefixes(text, array, 12)
        for a, b in zip(array[1:], array):
            x, y = octets[a : a + 12], octets[b : b + 12]
            assert shared[a] == next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))


def test_near_duplicates_equal_a_comparison_of_all_pairs(documents):
    draw = random.Random(6)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = sentence(draw, 150).split()
        for _ in range(draw.randrange(1, 12)):
            copy = list(words)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.find_near_duplicates(documents(texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }
    assert near_duplicates.find_near_duplicates(documents([])).count() == 0


def test_edits_that_are_similar_to_one_text_alone_are_linked(documents):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words)]
    for _ in range(1500):
        copy = list(words)
        for at in draw.sample(range(0, 400, 5), 8):
            copy[at + 2] = f"e{draw.random()}"
        texts.append(" ".join(copy))
    rows = near_duplicates.find_near_duplicates(documents(texts), percent=80).collect()
    assert len(rows) == len(texts) and {r.component_id for r in rows} == {0}


def test_similar_pairs_among_pages_with_much_text_in_common_are_found(documents):
    common, texts = " ".join(f"c{i}" for i in range(300)), []
    for i in range(700):
        own = [f"p{i}x{k}" for k in range(100)]
        texts += [" ".join([common, *own]), " ".join([common, *own[:60], *(f"q{i}x{k}" for k in range(40))])]
    rows = near_duplicates.find_near_duplicates(documents(texts), percent=80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_pages_that_quote_each_other_are_not_compared(documents, monkeypatch):
    compared, confirm = [], near_duplicates.confirm_pairs
    texts = [" ".join([*(f"q{i // 3}x{k}" for k in range(25)), *(f"p{i}x{k}" for k in range(75))]) for i in range(12_000)]

    def counted(texts, pairs, percent, width):
        compared.append(pairs.count())
        return confirm(texts, pairs, percent, width)

    monkeypatch.setattr(near_duplicates, "confirm_pairs", counted)
    rows = near_duplicates.find_near_duplicates(documents(texts), percent=80).collect()
    assert all(r.kept for r in rows) and sum(compared) < len(texts) / 10


def test_first_shingles_hold_enough_common_ones():
    draw = random.Random(9)
    for percent in (50, 80, 85, 100):
        for _ in range(300):
            both, one, other = (set(draw.sample(range(i, 3000, 3), draw.randrange(0, most))) for i, most in enumerate((300, 30, 30)))
            a, b = sorted(both | one), sorted(both | other)
            if both and 100 * len(both) >= percent * len(both | one | other):
                first = set(a[: near_duplicates.first_length(len(a), percent)]) & set(b[: near_duplicates.first_length(len(b), percent)])
                assert len(first) >= min(near_duplicates.shared_at_least(len(a), percent), near_duplicates.shared_at_least(len(b), percent)) >= 1


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 501), (501, 500)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 500: 500, 501: 500}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_items_are_found_and_clean_documents_left(spark, documents):
    draw = random.Random(7)
    items = [sentence(draw, draw.randrange(12, 40)) for _ in range(15)] + [None, "", "one two"]
    texts = [*ODD_TEXTS, *[sentence(draw, 80) for _ in range(30)]]
    want = {(4, 17)}
    for k in range(15):
        words = items[k].upper().replace(" ", ", ").split(" ")
        texts.append(f"{sentence(draw, 9)}\n{' '.join(words)}. {sentence(draw, 20)}")
        want.add((len(texts) - 1, k))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_contamination(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and all(r.similarity == 1 for r in found)
    assert decontamination.find_contamination(documents([]), benchmark).count() == 0


def test_one_changed_word_in_a_long_item_is_still_found(spark, documents):
    draw = random.Random(8)
    item = sentence(draw, 60)
    words = item.split()
    words[2] = "changed"
    found = decontamination.find_contamination(
        documents([sentence(draw, 30) + " " + " ".join(words) + " " + sentence(draw, 30)]), spark.createDataFrame([(1, item)], "item_id long, text string")
    ).collect()
    assert len(found) == 1 and 0.8 <= found[0].similarity < 1


def test_toxic_documents_score_high_and_passages_cover_the_words(spark, documents):
    draw = random.Random(9)
    # Made-up words stand for insults.
    insults = ["grubnik", "zolfart", "wexhead"]
    texts, toxic = [], []
    for i in range(600):
        words = sentence(draw, 40).split()
        if i % 6 == 0:
            at = draw.randrange(30)
            words[at : at + 3] = draw.choices(insults, k=3)
        texts.append(" ".join(words))
        toxic.append(int(i % 6 == 0))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 5] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(texts), labels)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(documents(texts + ODD_TEXTS), model).collect()}
    right = sum((rows[i].score >= 0.7) == bool(t) for i, t in enumerate(toxic) if i % 5 == 0)
    assert right >= 0.95 * 120 and len(rows) == 600 + len(ODD_TEXTS)
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[600].score < 0.5
    found = rows[0]
    assert any(w in texts[0][p.start : p.end] for p in found.passages for w in insults)


def test_words_end_at_any_space_and_unspaced_text_is_scored_to_its_end():
    def pieces(*texts):
        data = [t.encode() for t in texts]
        starts, ends = toxicity.word_pieces(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        return [b"".join(data)[a:b].decode() for a, b in zip(starts, ends)]

    assert pieces("one\u00a0two\u2014drei\u3000né", "x") == ["one", "two", "drei", "né", "x"]
    assert pieces("ab中文字。丙", "丁𠀀 é") == ["ab", "中文", "文字", "丙", "丁𠀀", "é"]
    assert "".join(pieces("é" * 100)) == "é" * 100 and len(pieces("é" * 100)) == 13 and pieces("", "") == []


def test_toxic_passages_late_in_unspaced_text_are_found(spark, documents):
    draw = random.Random(4)
    # Random characters; three of them stand for an insult.
    texts = ["".join(chr(draw.randrange(0x4E00, 0x4E40)) for _ in range(60)) + ("龘靐齉" * 2 if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(texts), labels)
    rows = toxicity.score_toxicity(documents(texts), model).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in rows) >= 95


def test_many_segments_that_each_begin_lower_take_one_pass():
    falling = [x for _ in range(300_000) for x in (1.0, -2.0)]
    assert len(toxicity.maximal_segments(falling)) == 300_000
    assert len(toxicity.maximal_segments([3.0, -2.0] * 300_000)) == 1


def test_clean_rows_keep_all_their_columns(spark, documents):
    texts = [f"{'vile ' * 8 if i % 4 == 0 else 'calm day at the lake '} {i}" for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = documents(texts + ODD_TEXTS)
    kept = toxicity.keep_clean(docs, toxicity.train_toxicity(docs, labels))
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(200 + len(ODD_TEXTS)) if i >= 200 or i % 4]


def test_toxicity_is_learned_from_every_labelled_document(spark):
    # Made-up texts, more than a bounded sample would take.
    docs = spark.range(24_000, numPartitions=4).selectExpr(
        "id as doc_id", "concat('calm day at the lake ', id % 50, if(id % 3 = 0, ' vile scum', '')) as text"
    )
    model = toxicity.train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic"))
    counted = docs.where("pmod(xxhash64(doc_id, 3), 1048576) / 1048576D < 2 / 3D").selectExpr("sum(size(split(text, ' ')))").first()[0]
    assert model.seen.sum() == counted


def test_no_toxic_examples_give_score_zero(spark, documents):
    model = toxicity.train_toxicity(documents(["a b"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(documents(["a b", None]), model).where("score > 0.001").count() == 0


def test_segments_equal_a_search_of_all_runs():
    draw = random.Random(10)
    for _ in range(300):
        scores = [draw.randrange(-4, 5) for _ in range(draw.randrange(1, 12))]
        found = toxicity.maximal_segments([float(s) for s in scores])
        best = max([sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)] + [0])
        assert max([s for *_, s in found] + [0]) == best == toxicity.document_runs(np.array(scores, float), np.array([0, len(scores)]))[0]
        assert all(sum(scores[a:b]) == s for a, b, s in found)


def test_languages_of_unseen_texts(documents):
    draw = random.Random(11)
    words = {"xx": ["kala", "mira", "tokka"], "yy": ["schrund", "pflatz", "gneist"], "zz": ["été", "forêt", "ñandú"]}
    langs = [draw.choice(list(words)) for _ in range(300)]
    texts = [" ".join(draw.choices(words[name], k=12)) for name in langs]
    model = language.train_language(documents(texts[:200], langs=langs[:200]))
    got = {r.doc_id: r for r in language.predict_language(documents(texts[200:] + ODD_TEXTS), model).collect()}
    assert [got[i].lang_pred for i in range(100)] == langs[200:]
    assert [got[100 + i].lang_pred == "und" for i in (0, 1, 2, 5)] == [True] * 4 and got[103].lang_pred != "und"
    nothing = language.train_language(documents(["a"]))
    assert language.predict_language(documents(["a"]), nothing).first().lang_pred == "und"


def test_licences_in_other_case_spelling_and_line_breaks(spark, documents):
    known = licences.known_licences(spark)
    mit = next(r.text for r in known.collect() if r.licence == "MIT" and r.kind == "text")
    other = mit.replace("<year> <copyright holders>", "2021 Some Body").upper().replace("\n", " \n").replace("SUBLICENSE", "SUBLICENCE")
    rows = {r.doc_id: r for r in licences.scan_licences(documents([other, "Text.\nReleased under the MIT licence\nmore", mit + " and more", *ODD_TEXTS]), known).collect()}
    assert rows[0].licence == "MIT" and rows[1].notices == ["MIT"] and rows[1].licence is None and rows[2].licence is None
    assert len(rows) == 3 + len(ODD_TEXTS) and rows[3].digest is None and rows[3].notices == []


def test_full_texts_of_common_licences_under_their_usual_titles(spark, documents):
    folder = Path(licences.__file__).parent / "licence_texts"
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [(folder / f"{name}.txt").read_text() for name in names]
    mit = (folder / "MIT.txt").read_text().partition("\n")[2]
    old = texts[1].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    texts += [mit, "The MIT License (MIT)\n" + mit, texts[0].partition("APPENDIX")[0], old.partition("How to Apply These Terms")[0]]
    rows = {r.doc_id: r.licence for r in licences.scan_licences(documents(texts), licences.known_licences(spark)).collect()}
    assert [rows[i] for i in range(len(texts))] == [*names, "MIT", "MIT", "Apache-2.0", "GPL-2.0"]


def test_licences_wrapped_at_any_width(spark, documents):
    known = [(r.licence, r.text) for r in licences.known_licences(spark).collect() if r.kind == "text" and r.licence in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause")]
    wrapped = []
    for licence, text in known:
        for width in range(60, 101, 5):
            # The line that names the holder stays a line of its own.
            parts = [p if "copyright (c)" in p.lower() or "copyright <" in p.lower() else textwrap.fill(p, width) for p in text.split("\n\n")]
            wrapped.append((licence, "\n\n".join(parts)))
    rows = {r.doc_id: r.licence for r in licences.scan_licences(documents([text for _, text in wrapped]), licences.known_licences(spark)).collect()}
    assert [text for i, (licence, text) in enumerate(wrapped) if rows[i] != licence] == []


def test_every_notice_is_found_among_long_lines(spark, documents):
    known = spark.createDataFrame([("A", "notice", "May be shared, whilst named."), ("B", "notice", "word " * 300)], "licence string, kind string, text string")
    texts = ["x\nMAY BE SHARED while named\ny", "x\n" + "Word, " * 300, "word " * 299]
    rows = {r.doc_id: r.notices for r in licences.scan_licences(documents(texts), known).collect()}
    assert rows == {0: ["A"], 1: ["B"], 2: []}


def test_fingerprints_locate_edits(spark):
    a = "one\ntwo two\n\nthree\nfour"
    df = spark.createDataFrame([(a, a.replace("three", "3")), (a, a), (None, ""), ("x", "y")], "a string, b string")
    prints = df.select(*[merkle.fingerprint(merkle.branches(F.col(c))).alias(c) for c in "ab"])
    rows = prints.select((F.col("a") == F.col("b")).alias("same"), merkle.likeness(F.col("a"), F.col("b")).alias("near"),
                         merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edits")).collect()
    assert [r.same for r in rows] == [False, True, True, False]
    assert [r.near for r in rows] == [0.75, 1.0, 1.0, 0.0]
    assert [tuple(e) for e in rows[0].edits] == [(1, 0)] and rows[1].edits == []


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_next_text_wraps_around(documents, ranges):
    texts = [f"t{i}" for i in range(9)] + [None]
    got = {r.doc_id: r.next_text for r in merkle.with_next_text(documents(texts).select("doc_id", "text"), ranges).collect()}
    assert got == {i: texts[(i + 1) % 10] for i in range(10)}
