"""Classify text quality with naive Bayes support vectors.

Features say which n-grams a text holds: pairs and triples of bytes, and runs
of words that repeat themselves.  Each indicator is scaled by the log ratio of
its frequency in the two classes; a linear hinge-loss model over the scaled
indicators is fitted by dual coordinate descent, and its margin is mapped to a
probability on rows kept out of the fit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.llm.columns import ROWS, SMALL, append_columns
from spamsift.llm.words import blocks, bytes_of, find_words

_BITS = 17
_REPEATS = 6  # repeat patterns: one word or two taking turns, at three lengths
SIZE = (1 << _BITS) + _REPEATS


class QualityModel(NamedTuple):
    weights: np.ndarray  # per feature, log-count ratio times fitted weight
    bias: float
    slope: float  # of the map from margins to log odds
    offset: float


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature of every n-gram that a text holds, once each."""
    data, offsets = bytes_of(column)
    count = len(column)
    held = np.zeros((count, SIZE), bool)
    text = np.repeat(np.arange(count, dtype=np.int64), np.diff(offsets))
    wide = data.astype(np.uint32)
    pair = (wide[:-1] << np.uint32(8)) | wide[1:]
    triple = (pair[:-1] << np.uint32(8)) | wide[2:] | np.uint32(1 << 24)
    for gram in (pair, triple):
        span = len(data) - len(gram)
        inside = text[: len(gram)] == text[span:]
        slot = (gram * np.uint32(2_654_435_761)) >> np.uint32(32 - _BITS)
        held.reshape(-1)[(text[: len(gram)] * SIZE + slot)[inside]] = True
    words = find_words(column)
    owner = words.text
    for k, gap in enumerate((1, 2)):
        same = (words.code[gap:] == words.code[:-gap]) & (owner[gap:] == owner[:-gap])
        run = np.arange(len(same)) - np.maximum.accumulate(np.where(same, -1, np.arange(len(same)))) if len(same) else np.zeros(0, np.int64)
        for j, least in enumerate((2, 4, 8)):
            held[owner[gap:][run >= least], (1 << _BITS) + 3 * k + j] = True
    return np.divmod(np.flatnonzero(held.reshape(-1)), SIZE)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "quality", sample: int = 2000) -> QualityModel:
    """Learn from about `sample` labelled documents of each class, chosen by id hash.

    Rows without a label teach nothing.  With one class or none, every text
    scores that class's share (1 without labels).
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in marked.join(docs.select(F.col(doc_id).alias("id")), "id").groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(SIZE), 0.0, 0.0, -30.0 if 0 in counts else 30.0)
    share = F.when(F.col("label") == 1, sample / counts[1]).otherwise(sample / counts[0])
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("id", "label", "text")

    def extract(batches):
        for batch in blocks(batches, size=SMALL, rows=ROWS):
            owner, feature = features(batch.column("text"))
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(first), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), held], ["id", "label", "held"])

    table = rows.mapInArrow(extract, "id long, label int, held array<int>").toArrow().sort_by("id")
    return _train([np.asarray(x, np.int64) for x in table["held"].combine_chunks().to_numpy(zero_copy_only=False)],
                  table["label"].to_numpy() * 2.0 - 1, np.log(counts[1] / counts[0]))


def _train(rows: list[np.ndarray], y: np.ndarray, prior: float, penalty: float = 0.1, epochs: int = 12) -> QualityModel:
    """Dual coordinate descent on four fifths of the rows; margins calibrated on the rest."""
    kept = np.arange(len(rows)) % 5 != 0
    count = {s: np.ones(SIZE) for s in (1.0, -1.0)}
    for row, sign in zip(rows, y, strict=True):
        count[sign][row] += 1
    ratio = np.log(count[1.0] / (np.sum(y > 0) + 2)) - np.log(count[-1.0] / (np.sum(y < 0) + 2))
    w, bias, alpha = np.zeros(SIZE), 0.0, np.zeros(len(rows))
    square = np.array([np.sum(ratio[r] ** 2) + 1 for r in rows])
    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(kept)):
            scaled = ratio[rows[i]]
            gradient = y[i] * (w[rows[i]] @ scaled + bias) - 1
            step = np.clip(alpha[i] - gradient / square[i], 0, penalty) - alpha[i]
            if step:
                alpha[i] += step
                w[rows[i]] += step * y[i] * scaled
                bias += step * y[i]
    weights = w * ratio
    rest = np.flatnonzero(~kept)
    margin, target = np.array([weights[rows[i]].sum() + bias for i in rest]), (y[rest] + 1) / 2
    slope, offset = 1.0, 0.0
    for _ in range(500):  # logistic regression of the label on the margin
        error = target * 0.98 + 0.01 - 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        slope, offset = slope + 0.5 * np.mean(error * margin) / (1 + np.mean(margin**2)) * 4, offset + 0.5 * np.mean(error)
    sampled = np.log(max(np.sum(y > 0), 1) / max(np.sum(y < 0), 1))
    return QualityModel(weights, float(bias), float(slope), float(offset + prior - sampled))


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append score, the probability of label 1, to every row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(column):
        known = shared.value
        owner, feature = features(column)
        margin = np.bincount(owner, known.weights[feature], len(column)) + known.bias
        return [1 / (1 + np.exp(-np.clip(known.slope * margin + known.offset, -30, 30)))]

    return append_columns(docs, text, keep, "score double", make)
