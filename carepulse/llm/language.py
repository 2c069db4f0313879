"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.blocks import segment_sums, text_blocks
from carepulse.llm.features import mixed

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
MAX_TRAINING_DOCUMENTS = 3_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages and the log-probability of each n-gram bucket in each of them."""

    languages: list[str]
    log_probability: np.ndarray  # languages x buckets
    log_prior: np.ndarray


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a block, ASCII and Latin-1 letters in lower case, and each text's offsets in them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4").astype(np.uint64)
    points = points + np.uint64(32) * (((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE) & (points != 0xD7)))
    begins = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
    return points, begins[offsets]


def _ngrams(points: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of each order, and each text's offsets in them; none crosses two texts."""
    for n in ORDERS:
        if len(points) < n:
            continue
        key = np.full(len(points) - n + 1, n, np.uint64)
        for i in range(n):
            key = (key << np.uint64(21)) ^ (key >> np.uint64(43)) ^ points[i : len(points) - n + 1 + i]
        buckets = (mixed(key) & np.uint64(BUCKETS - 1)).astype(np.int64)
        inside = np.ones(len(buckets), bool)
        for i in range(1, n):  # n-grams that begin in a text's last characters end in the next
            late = bounds[1:] - i
            inside[late[(late >= 0) & (late < len(buckets))]] = False
        kept = np.concatenate([np.zeros(1, np.int64), np.cumsum(inside)])
        yield buckets[inside], kept[np.minimum(bounds, len(buckets))]


def _count(batches: Iterator[pa.RecordBatch], languages: list[str]):
    """One row for each task: n-gram counts by language."""
    counts = np.zeros((len(languages), BUCKETS), np.int64)
    at = {name: i for i, name in enumerate(languages)}
    for rows, data, offsets in text_blocks(batches):
        own = np.array([at[x] for x in rows.column("lang").to_pylist()])
        points, bounds = _characters(data, offsets)
        for buckets, edges in _ngrams(points, bounds):
            of = np.repeat(own, np.diff(edges))
            counts += np.bincount(of * BUCKETS + buckets, minlength=counts.size).reshape(counts.shape)
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])


def train_language(docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the model to documents with a known ``lang``.

    About ``max_documents`` of each language are taken, drawn by a hash of
    ``doc_id``, so rare languages keep all of theirs. Rows without a language
    or text are left out.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row a language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, max_documents / sizes[name]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1 << 20)) / float(1 << 20)
    sample = known.where(draw < share[F.col("lang")]).select("text", "lang").repartition(4)
    counts = np.zeros((len(languages), BUCKETS), np.int64)
    for row in sample.mapInArrow(partial(_count, languages=languages), "counts binary").collect():  # one row a task
        counts += np.frombuffer(row.counts, np.int64).reshape(counts.shape)
    smooth = counts + 0.5
    prior = np.array([sizes[name] for name in languages], np.float64)
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()))


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lower = data | 32
    found = segment_sums(((lower >= 97) & (lower <= 122)).astype(np.int64), offsets) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)).tolist():
        text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel):
    names = [*model.languages, UNDETERMINED]
    for rows, data, offsets in text_blocks(batches):
        likelihood = np.tile(model.log_prior, (len(offsets) - 1, 1))
        points, bounds = _characters(data, offsets)
        for buckets, edges in _ngrams(points, bounds):
            for k, table in enumerate(model.log_probability):
                likelihood[:, k] += segment_sums(table[buckets], edges)
        known = _has_letter(data, offsets) & (len(model.languages) > 0)
        best = np.full(len(known), len(model.languages))
        score = np.zeros(len(known))
        if model.languages:
            odds = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
            best = np.where(known, likelihood.argmax(axis=1), best)
            score = np.where(known, 1 / odds.sum(axis=1), 0.0)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([names[i] for i in best.tolist()]), pa.array(score)], ["doc_id", "lang_pred", "score"]
        )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict every text's language: ``doc_id``, ``lang_pred`` and ``score``, the probability of that language.

    Texts that are NULL or have no letter get ``und`` with score 0, as does
    every text when the model has learned no language.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predict, model=model), f"doc_id {kind}, lang_pred string, score double"
    )
