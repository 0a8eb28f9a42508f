"""Identify languages by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte is
coded by the longest context in which it was seen; every shorter step costs
that context's escape, whose probability is the share of its distinct
followers (method C).  Statistics are frozen after training, so a text's code
length under each language is exact, and the shortest one names its language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.llm.columns import append_columns
from spamsift.llm.words import blocks, bytes_of

UNDETERMINED = "und"
_WIDTH = 4  # bytes of a window: a context of three and the byte it predicts
_SLOTS = 22  # bits of the direct-address table over windows


class Order(NamedTuple):
    """Windows of one length in any language; the code length of their last byte."""

    windows: np.ndarray  # sorted
    bits: np.ndarray  # windows x languages
    contexts: np.ndarray  # sorted
    escape: np.ndarray  # contexts x languages: bits to give up the context


class LanguageModel(NamedTuple):
    names: list[str]
    orders: list[Order]  # from the longest window to single bytes
    slots: np.ndarray  # window hash -> index in the longest order


def _windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The four bytes up to each byte, as integers; texts begin after spaces."""
    data, offsets = bytes_of(column)
    padded = np.concatenate([np.full(_WIDTH - 1, 32, np.uint8), data])
    window = np.zeros(len(data), np.uint32)
    for k in range(_WIDTH):
        window = (window << np.uint32(8)) | padded[k : k + len(data)]
    for k in range(_WIDTH - 1):  # the k-th byte of a text sees k bytes of it
        at = offsets[:-1][np.diff(offsets) > k] + k
        seen = (1 << 8 * (k + 1)) - 1
        window[at] = (window[at] & np.uint32(seen)) | np.uint32(0x20202020 & ~seen)
    return window, offsets


def _slot(window: np.ndarray) -> np.ndarray:
    return (window * np.uint32(2_654_435_761)) >> np.uint32(32 - _SLOTS)


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        sample: int = 1500) -> LanguageModel:
    """Learn from about `sample` documents of each language, chosen by id hash.

    Rows without text or language teach nothing.  Only window counts of this
    bounded sample reach the driver.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    names = sorted(counts)
    if not names:
        return LanguageModel([], [], np.zeros(1, np.int32))
    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, sample / counts[name]))))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)

    def count(batches):
        for batch in blocks(batches):
            window, offsets = _windows(batch.column("text"))
            index = np.searchsorted(names, batch.column("lang").to_pylist())
            key, n = np.unique(np.repeat(index, np.diff(offsets)).astype(np.int64) << 32 | window, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    table = chosen.select("lang", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    key, n = table["key"].to_numpy(), table["n"].to_numpy()
    windows, row = np.unique(key & 0xFFFFFFFF, return_inverse=True)
    times = np.zeros((len(windows), len(names)))
    times[row, key >> 32] = n
    return _build(names, windows, times)


def _build(names: list[str], windows: np.ndarray, times: np.ndarray) -> LanguageModel:
    """Code lengths of all windows, from single bytes up to the longest."""
    levels = [(windows, times)]
    for width in range(_WIDTH - 1, 0, -1):
        shorter, row = np.unique(levels[-1][0] & ((1 << 8 * width) - 1), return_inverse=True)
        total = np.zeros((len(shorter), len(names)))
        np.add.at(total, row, levels[-1][1])
        levels.append((shorter, total))
    orders: list[Order] = []
    for width, (keys, n) in enumerate(reversed(levels), 1):
        contexts, row = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(names))), np.zeros((len(contexts), len(names)))
        np.add.at(total, row, n)
        np.add.at(kinds, row, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            own = -np.log2(n / (total + kinds)[row])
        if width == 1:
            lower = 8.0
        else:
            lower = orders[-1].bits[np.searchsorted(orders[-1].windows, keys & ((1 << 8 * (width - 1)) - 1))]
        orders.append(Order(keys, np.where(n > 0, own, escape[row] + lower).astype(np.float32), contexts, escape.astype(np.float32)))
    slots = np.zeros(1 << _SLOTS, np.int32)
    slots[_slot(windows.astype(np.uint32))] = np.arange(len(windows))
    return LanguageModel(names, orders[::-1], slots)


def _rare(orders: list[Order], window: np.ndarray) -> np.ndarray:
    """Code lengths of any windows, found order by order."""
    bits = np.zeros((len(window), orders[0].bits.shape[1]), np.float32)
    open_ = np.arange(len(window))
    for width, order in zip(range(_WIDTH, 0, -1), orders, strict=True):
        part = window[open_].astype(np.int64) & ((1 << 8 * width) - 1)
        at = np.minimum(np.searchsorted(order.windows, part), len(order.windows) - 1)
        found = order.windows[at] == part
        bits[open_[found]] += order.bits[at[found]]
        open_, part = open_[~found], part[~found] >> 8
        at = np.minimum(np.searchsorted(order.contexts, part), len(order.contexts) - 1)
        seen = order.contexts[at] == part
        bits[open_[seen]] += order.escape[at[seen]]
    bits[open_] += 8.0
    return bits


def code_lengths(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Bits to code each text, per language."""
    window, offsets = _windows(column)
    row = model.slots[_slot(window)]
    bits = model.orders[0].bits[row]
    missed = np.flatnonzero(model.orders[0].windows[row] != window)
    if len(missed):
        bits[missed] = _rare(model.orders, window[missed])
    total = np.zeros((len(offsets) - 1, len(model.names)))
    full = np.diff(offsets) > 0
    if full.any():
        total[full] = np.add.reduceat(bits, offsets[:-1][full], axis=0, dtype=np.float64)
    return total


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append lang_pred and score (the language's posterior, 0 to 1) to every row.

    Texts that are null or without any letter are `und` with score 0, as is
    every text under a model without languages.  Ties go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array([*model.names, UNDETERMINED], pa.string())

    def make(column):
        known = shared.value
        if not known.names:
            return [pa.array([UNDETERMINED] * len(column), pa.string()), np.zeros(len(column))]
        bits = code_lengths(known, column)
        score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        letters = np.array([t is not None and any(map(str.isalpha, t)) for t in column.to_pylist()], bool)
        return [names.take(pa.array(np.where(letters, bits.argmin(axis=1), len(known.names)))), np.where(letters, score, 0.0)]

    return append_columns(docs, text, keep, "lang_pred string, score double", make)


def is_known(lang: Column) -> Column:
    """Whether a prediction names a language."""
    return F.coalesce(lang != UNDETERMINED, F.lit(False))
