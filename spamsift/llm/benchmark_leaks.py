"""Find benchmark passages in training text with spaced seeds.

A seed is a hash of the words at some positions of a window; a mask says
which.  Since masks skip positions, a passage with substituted words still
shares seeds with its original.  Seeds of every word of both sides are joined.
Each alignment of document and item that has a hit is then verified: their
words are compared one by one, and those that are equal are counted.

Everything is DataFrame functions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.session import checkpoint_root

#: Word positions that each mask compares, within a window of `SPAN` words.
MASKS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 6))
SPAN = 7
#: Tables are sent to every executor up to so many rows and bytes of content, and shuffled beyond.
MAX_BROADCAST, MAX_BYTES = 2_000_000, 50_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once and not at each use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """`rows`, which have `words`, once for every mask and window: with the window's place `at` and its `seed`."""
    last = F.size("words") - (masks[0][-1] + 1)
    # Exploding a column would make Spark filter on it first, which cuts every text into words twice.
    windows = rows.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    return windows.select("*", F.explode(F.array(*(
        F.xxhash64(F.lit(number), *(F.get("words", F.col("at") + k) for k in mask))
        for number, mask in enumerate(masks)))).alias("seed"))


def _small(rows: DataFrame, size: Column | int = 24) -> DataFrame:
    """`rows`, each of about `size` bytes, marked for broadcast if they are few and small."""
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum(F.lit(size) if isinstance(size, int) else size), F.lit(0))).first()
    return F.broadcast(rows) if count <= MAX_BROADCAST and total <= MAX_BYTES else rows


def _short_leaks(docs: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Documents that hold all words of an item shorter than a window, by a seed of them all."""
    items = items.where(F.size("words").between(1, SPAN - 1))
    found = []
    for (size,) in items.select(F.size("words")).distinct().collect():  # at most six
        whole = (tuple(range(size)),)
        seeds = _seeds(items.where(F.size("words") == size), whole).select(F.col("key").alias("item_id"), "seed")
        found.append(_seeds(docs, whole).join(_small(seeds), "seed").groupBy("doc_id", "item_id").agg(F.min("at").alias("first_word")).select(
            "doc_id", "item_id", F.lit(size).cast("long").alias("matched_words"), F.lit(size).alias("item_words"), "first_word"))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", min_share: float = 0.5, min_words: int = 20) -> DataFrame:
    """Documents that hold at least `min_share` of an item's words in place, or `min_words` of them.

    One row per document id and item: doc_id, item_id, matched_words,
    item_words and first_word, where the item's start would lie in the
    document.  Words are runs of letters and digits in lower case.  They count
    from `min_words` before an alignment's first hit to as many after its last,
    so that words which agree by chance in a long item make no leak.  Of items
    shorter than seven words, all words must stand in a row.  Null and empty
    texts match nothing; repeated rows count once.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    split = texts.select("doc_id", _words(F.col("text")).alias("words"))
    every = benchmark.select(F.col(item_id).alias("key"), _words(F.col(item_text)).alias("words"))
    seeds = _seeds(every).select(F.col("key").alias("item_id"), F.size("words").alias("item_words"), F.col("at").alias("item_at"), "seed")
    hits = (
        _seeds(split).join(_small(seeds), "seed")
        .groupBy("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("first_word"))
        .agg(F.greatest(F.min("item_at") - min_words, F.lit(0)).alias("start"), (F.max("item_at") + (SPAN + min_words)).alias("end"))
        .withColumn("end", F.least("end", "item_words"))
        .checkpoint()
    )
    places = _small(hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("item_id", "item_words", "first_word", "start", "end")).alias("places")), F.size("places") * 40)
    every = every.distinct()
    items = _small(every, F.octet_length(F.array_join("words", " ")) + 24 * F.size("words"))

    def passages(words: Column) -> Column:
        return F.transform("places", lambda p: F.struct(
            p["item_id"].alias("item_id"), p["item_words"].alias("item_words"), p["first_word"].alias("first_word"), p["start"].alias("start"),
            F.transform(F.sequence(p["start"], p["end"] - 1), lambda k: F.get(words, p["first_word"] + k)).alias("passage")))

    equal = F.zip_with("passage", F.slice("words", F.col("start") + 1, F.size("passage")), lambda a, b: a == b)
    long = (
        texts.join(places, F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .select("doc_id", F.explode(_bound(_words(F.col("text")), passages)).alias("at")).select("doc_id", "at.*")
        .join(items, F.col("item_id").eqNullSafe(F.col("key")) & (F.col("item_words") == F.size("words")))
        .withColumn("matched_words", F.size(F.filter(equal, lambda same: same)).cast("long"))
        .where(F.col("matched_words") >= F.least(F.ceil(F.col("item_words") * min_share), F.lit(min_words)))
        .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("matched_words", "item_words", "first_word"), F.struct("matched_words", -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
    return reduce(DataFrame.union, _short_leaks(split, every), long)


def drop_leaks(docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """`docs` without the documents in `leaks`."""
    return docs.join(leaks.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti")
