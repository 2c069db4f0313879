"""Toxic passages and document scores by maximum-scoring segment search.

Each word has a log-odds score: how much likelier it makes a toxic document,
with Dirichlet priors that pull a rare word towards the rate of words with the
same beginning, and those towards the rate of all words. Less a small drift,
scores of ordinary text are negative on average, so a run of words whose sum
is high stands out. One linear scan finds all such maximal runs. How high a
clean text's best run gets by chance follows an extreme-value distribution,
fitted to clean documents; a document's runs count by how far they exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from unicodedata import category, name

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import SMALL_BLOCK, text_blocks
from carepulse.llm.features import span_hashes, word_spans
from carepulse.session import WorkTables

# Word counts are kept in so many hash buckets: a model of fixed size.
BUCKETS = 1 << 19
STEM_BYTES = 4
# Words of more bytes are taken in groups of so many characters.
LONGEST_WORD = 64
GROUP = 8
# Scripts that put no spaces between words.
UNSPACED = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR", "TIBETAN", "YI ", "BOPOMOFO")
DRIFT = 1.0
# Words of average rate that every word and every beginning is taken to have been seen besides: the best of these is taken.
PRIORS = (1.0, 2.0, 4.0, 8.0)
# Labels up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_LABELS = 2_000_000
# Steps to one in which runs and excesses are added up, so that their sums are the same in any order.
STEPS = 1 << 20
# Excesses that differ by less than this share of one are counted together, by their mean.
BINS = 1 << 10
REJECT_SCORE = 0.7


COUNTS = ("toxic", "other", "toxic_stems", "other_stems")


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of words in toxic and in all documents and rates of word beginnings, by hash bucket; fitted curves."""

    toxic: np.ndarray
    seen: np.ndarray
    stem_rate: np.ndarray
    base: float  # log-odds of all words together
    prior: float
    scale: float = 1.0  # of the extreme-value distribution of clean documents' best runs
    location: float = 0.0
    slope: float = 0.0  # of the logistic curve from excess to score
    intercept: float = -20.0


@cache
def _character_kinds() -> np.ndarray:
    """For each code point: 0 if it ends a word, 2 if its script has no spaces between words, otherwise 1."""
    kinds = np.ones(0x110000, np.uint8)
    kinds[0x20000:0x40000] = 2
    for c in range(128, 0x20000):
        if category(chr(c))[0] in "ZP" or category(chr(c)) == "Cc" or c in (0x200B, 0x2060, 0xFEFF):
            kinds[c] = 0
        elif name(chr(c), "").startswith(UNSPACED):
            kinds[c] = 2
    return kinds


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all that is scored: words, pairs of neighbouring characters and groups of characters.

    Words end at spaces and punctuation of any script. Where a script has no
    spaces, every two neighbouring characters count as a word, and a word over
    ``LONGEST_WORD`` bytes is cut into groups of ``GROUP`` characters, so that
    no part of a text is left out.
    """
    leads = np.flatnonzero(data >= 0xC2)
    first = data[leads].astype(np.int64)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        code[more] = code[more] << 6 | data[leads[more] + k] & 0x3F
    kind = _character_kinds()[code]
    spaced = data.copy()
    for k in range(4):
        spaced[leads[(kind != 1) & (size > k)] + k] = 32
    starts, ends = word_spans(spaced, offsets)

    single, single_end = leads[kind == 2], (leads + size)[kind == 2]
    text = np.searchsorted(offsets, single, side="right")
    joined = np.zeros(len(single) + 1, bool)
    joined[1:-1] = (single[1:] == single_end[:-1]) & (text[1:] == text[:-1])
    pair_end = np.where(joined[1:], np.append(single_end[1:], 0), single_end) if len(single) else single_end
    kept = joined[1:] | ~joined[:-1]  # the last character of a run is in the pair before

    long = np.flatnonzero(ends - starts > LONGEST_WORD)
    groups = [a + np.flatnonzero((data[a:b] & 0xC0) != 0x80)[::GROUP] for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    group_ends = [np.append(g[1:], b) for g, b in zip(groups, ends[long].tolist())]
    starts = np.concatenate([np.delete(starts, long), single[kept], *groups])
    ends = np.concatenate([np.delete(ends, long), pair_end[kept], *group_ends])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Spans of all words, and the buckets of each whole word and of its beginning."""
    starts, ends = word_pieces(data, offsets)
    lengths = ends - starts
    whole = span_hashes(data, starts, lengths) % np.uint64(BUCKETS)
    stem = span_hashes(data, starts, np.minimum(lengths, STEM_BYTES)) % np.uint64(BUCKETS)
    return starts, ends, whole.astype(np.int64), stem.astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]):
    """The counts of a task's buckets: words in toxic and in other documents, and beginnings in both."""
    counts = np.zeros((4, BUCKETS), np.int64)
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        toxic = rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        starts, _, whole, stem = _words(data, offsets)
        of_toxic = toxic[np.searchsorted(offsets, starts, side="right") - 1]
        for k, buckets in ((0, whole), (2, stem)):
            counts[k] += np.bincount(buckets[of_toxic], minlength=BUCKETS)
            counts[k + 1] += np.bincount(buckets[~of_toxic], minlength=BUCKETS)
    used = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(used, len(used) // 50_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), *[pa.array(c[part]) for c in counts]], ["bucket", *COUNTS])


def _models_of(counts: np.ndarray) -> list[ToxicityModel]:
    """One model for each of the priors; they share the counts."""
    toxic, other, toxic_stems, other_stems = counts.astype(np.float32)
    n_toxic, n_all = int(counts[0].sum(dtype=np.int64)), int(counts[:2].sum(dtype=np.int64))
    overall = (n_toxic + 1) / (n_all + 2)
    seen, stems = toxic + other, toxic_stems + other_stems
    return [
        ToxicityModel(toxic, seen, (toxic_stems + np.float32(p * overall)) / (stems + np.float32(p)), float(np.log(overall / (1 - overall))), p)
        for p in PRIORS
    ]


def word_scores(model: ToxicityModel, whole: np.ndarray, stem: np.ndarray) -> np.ndarray:
    """Log-odds of each word against the rate of all words, less the drift."""
    rate = (model.toxic[whole] + model.prior * model.stem_rate[stem]) / (model.seen[whole] + model.prior)
    rate = np.clip(rate.astype(np.float64), 1e-6, 1 - 1e-6)
    return np.log(rate / (1 - rate)) - model.base - DRIFT


def document_runs(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The highest sum of consecutive scores in each document (0 where none is positive).

    A running sum less its minimum so far gives the best run that ends at each
    word. Lowering the sums of each further document by more than any run can
    reach starts that minimum anew there.
    """
    sizes = np.diff(bounds)
    best = np.zeros(len(sizes))
    if len(scores) == 0:
        return best
    doc = np.repeat(np.arange(len(sizes)), sizes)
    apart = doc * (np.abs(scores).sum() + 1.0)
    before = np.concatenate([np.zeros(1), np.cumsum(scores)[:-1]]) - apart
    run = before + scores - np.minimum.accumulate(before)
    full = sizes > 0
    best[full] = np.maximum(np.maximum.reduceat(run, bounds[:-1][full]), 0)
    return best


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of a sequence, in one linear pass.

    A segment is kept when no part of it scores as much as the whole and no
    kept segment that contains it scores more.
    """
    total = 0.0
    # Start, end, sum before, sum after, and the place of the nearest earlier segment that begins lower.
    held: list[tuple[int, int, float, float, int]] = []
    for i, s in enumerate(scores):
        low, total = total, total + s
        if s <= 0:
            continue
        start, j = i, len(held) - 1
        while True:
            while j >= 0 and held[j][2] >= low:
                j = held[j][4]
            if j < 0 or held[j][3] >= total:
                break
            start, low, before = held[j][0], held[j][2], held[j][4]
            del held[j:]
            j = before
        held.append((start, i + 1, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in held]


def _excess(model: ToxicityModel, score: np.ndarray | float, words: np.ndarray | float):
    """By how much a run's score exceeds what chance gives in a clean document of so many words (log of 1 / E-value)."""
    return model.scale * (score - model.location) - np.log(np.maximum(words, 1))


def _passages(model: ToxicityModel, offsets: np.ndarray, found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's total excess and its significant passages, as byte ranges, from the block's words."""
    starts, ends, whole, stem = found
    scores = word_scores(model, whole, stem)
    bounds = np.searchsorted(starts, offsets)
    words = np.diff(bounds)
    best = document_runs(scores, bounds)
    total = np.zeros(len(words))
    passages: list[list[dict]] = [[] for _ in words]
    for d in np.flatnonzero((best > 0) & (_excess(model, best, words) > 0)).tolist():
        first = int(bounds[d])
        for a, b, s in maximal_segments(scores[first : bounds[d + 1]].tolist()):
            excess = float(_excess(model, s, words[d]))
            if excess > 0:
                total[d] += excess
                passages[d].append({
                    "start": int(starts[first + a] - offsets[d]), "end": int(ends[first + b - 1] - offsets[d]), "excess": excess,
                })
    return total, passages


def _clean_runs(batches: Iterator[pa.RecordBatch], models: list[ToxicityModel]):
    """For each model, sums over clean texts: their number, highest runs, squares of these and logarithms of lengths."""
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        starts, _, whole, stem = _words(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        clean = rows.column("toxic").to_numpy() == 0
        length = np.rint(STEPS * np.log(np.maximum(np.diff(bounds)[clean], 1))).astype(np.int64)
        best = [document_runs(word_scores(m, whole, stem), bounds)[clean] for m in models]
        sums = [[k, len(b), *[np.rint(STEPS * v).astype(np.int64).sum() for v in (b, b * b)], length.sum()] for k, b in enumerate(best)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*sums)], ["model", "n", "best", "squares", "length"])


def _excesses(batches: Iterator[pa.RecordBatch], models: list[ToxicityModel]):
    """For each model and text, the logarithm of one more than its total excess, in steps."""
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        found = _words(data, offsets)
        for k, model in enumerate(models):
            value = np.rint(STEPS * np.log1p(_passages(model, offsets, found)[0])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), k)), rows.column("toxic"), pa.array(value)], ["model", "toxic", "value"])


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly ridged logistic regression on one input, seen ``n`` times, by Newton's method."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (n * (p - y)) + 0.01 * w
        step = np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(2), gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to all labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Two thirds of them, drawn by a hash of ``doc_id``, give the word counts, the
    others the two curves and the prior under which they tell toxic documents
    best. Rows with a NULL label are left out; of repeated labels the highest
    counts. Without toxic or without clean examples every later score is 0.
    """
    work = WorkTables(docs.sparkSession, "toxicity")
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    few = known.count() <= BROADCAST_LABELS
    labelled = docs.select("doc_id", "text").join(F.broadcast(known) if few else known, "doc_id")
    # Read three times; a shuffle of all texts is done once only.
    labelled = labelled if few else work.save(labelled, "labelled")
    for_counts = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) / float(1 << 20) < 2 / 3
    texts, rest = (labelled.where(x).select("toxic", "text") for x in (for_counts, ~for_counts))

    counted = texts.mapInArrow(_count, ", ".join(f"{c} long" for c in ("bucket", *COUNTS)))
    total = counted.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in COUNTS]).toArrow()  # at most one row a bucket
    counts = np.zeros((4, BUCKETS), np.int64)
    counts[:, total["bucket"].to_numpy()] = [total[c].to_numpy() for c in COUNTS]
    models = _models_of(counts)

    sums = ("n", "best", "squares", "length")
    runs = rest.mapInArrow(partial(_clean_runs, models=models), ", ".join(f"{c} long" for c in ("model", *sums)))
    runs = runs.groupBy("model").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in sums]).collect()  # one row a model
    for row in runs if counts[0].any() else []:
        n = int(row.n)
        if n == 0:
            continue
        best, squares, length = (int(x) / n / STEPS for x in (row.best, row.squares, row.length))
        # Moments of the Gumbel distribution: standard deviation pi / (scale sqrt 6), mean location + 0.5772 / scale.
        scale = float(np.pi / (np.sqrt(6) * max(np.sqrt(max(squares - best**2, 0)), 0.1)))
        models[row.model] = replace(models[row.model], scale=scale, location=best - length / scale - 0.5772 / scale)
    # A few thousand rows for any number of documents.
    excesses = rest.mapInArrow(partial(_excesses, models=models), "model long, toxic int, value long")
    binned = excesses.groupBy("model", "toxic", F.expr(f"value div {STEPS // BINS}").alias("bin")).agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    rows = np.array(sorted(tuple(r) for r in binned.selectExpr("model", "toxic", "sum / n", "n").collect()), np.float64).reshape(-1, 4)
    if not few:
        work.drop("labelled")
    if not counts[0].any() or len(np.unique(rows[:, 1])) < 2:
        return _models_of(counts)[0]
    fitted = []
    for k, model in enumerate(models):
        toxic, value, n = rows[rows[:, 0] == k, 1:].T
        slope, intercept = _logistic(value / STEPS, toxic, n)
        margin = (slope * value / STEPS + intercept) * np.where(toxic == 1, 1, -1)
        fitted.append((np.average(np.logaddexp(0, -margin), weights=n), replace(model, slope=slope, intercept=intercept)))
    return min(fitted, key=lambda f: f[0])[1]


def _scores(model: ToxicityModel, total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * np.log1p(total) + model.intercept, -30, 30)))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel):
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("excess", pa.float64())]))
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        total, passages = _passages(model, offsets, _words(data, offsets))
        score = _scores(model, total)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(score), pa.array(passages, passage)], ["doc_id", "score", "passages"]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and its toxic ``passages``.

    A passage is a byte range of the text with its excess over chance. NULL and
    empty texts have no passage and get the lowest score; repeated rows are
    scored alike, each by itself.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score, model=model),
        f"doc_id {kind}, score double, passages array<struct<start: bigint, end: bigint, excess: double>>",
    )


def _clean(batches: Iterator[pa.RecordBatch], model: ToxicityModel, reject: float):
    for rows, data, offsets in text_blocks(batches, SMALL_BLOCK):
        yield rows.filter(pa.array(_scores(model, _passages(model, offsets, _words(data, offsets))[0]) < reject))


def keep_clean(docs: DataFrame, model: ToxicityModel, reject: float = REJECT_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``reject``, with all their columns; NULL and empty texts stay."""
    return docs.mapInArrow(partial(_clean, model=model, reject=reject), docs.schema)
