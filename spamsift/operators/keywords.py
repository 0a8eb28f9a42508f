"""Keyword tracking: keep posts whose text contains a tracked term.

Terms match whole tokens ignoring case, where a token is a maximal run of
Unicode letters, decimal digits and underscores.  Each post's distinct tokens
are joined with the term list, whatever its length, so only tokens and line ids
are shuffled.  On a stream, ``streaming.sink.start_table`` applies this to every
micro-batch.  :func:`rate_words` tells which words are worth tracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.sources.posts import CORRUPT_COLUMN, is_json_object

TOKEN_SPLIT = r"[^\p{L}\p{Nd}_]+"

# Posts whose rows one task brings together by their id; their texts are held meanwhile.
POSTS_PER_TASK = 50_000


def normalised_terms(terms: DataFrame) -> DataFrame:
    """Trimmed, lower-cased, distinct terms."""
    return (terms.select(F.lower(F.trim(F.col("term"))).alias("term"))
                 .filter(F.col("term") != "").distinct())


def text_tokens(text) -> "F.Column":
    """Lower-cased tokens: runs of Unicode letters, decimal digits and underscores."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), TOKEN_SPLIT), lambda x: x != "")


def track_keywords(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """``(line_id, matched)`` for lines whose JSON text contains a term;
    ``matched`` holds the distinct matching terms in ascending order."""
    parsed = F.from_json(F.col("value"), f"text STRING, {CORRUPT_COLUMN} STRING",
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    with_text = lines.select("line_id", "value", parsed.alias("p"))
    # Lines the parser flags are checked once more for being a JSON object.
    valid = F.when(F.col(f"p.{CORRUPT_COLUMN}").isNull(), F.lit(True)).otherwise(is_json_object("value"))
    posts = (with_text.filter(F.col("p.text").isNotNull() & valid)
                      .select("line_id", text_tokens("p.text").alias("tokens")))
    exploded = posts.select("line_id", F.explode(F.array_distinct("tokens")).alias("term"))
    return (exploded.join(normalised_terms(terms), "term")
                    .groupBy("line_id")
                    .agg(F.array_sort(F.collect_set("term")).alias("matched")))


def word_counts(posts: DataFrame) -> DataFrame:
    """``(word, posts, spam_posts)`` of ``posts (id_str, text, flagged)``; the empty word stands for all posts.

    A post's words are told apart within its own row, so no task holds those of many posts.
    Larger inputs are dealt to more tasks, so that each holds the texts of as many posts as before.
    """
    tasks = max(int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")), posts.count() // POSTS_PER_TASK)
    def words(rows: Column) -> Column:
        tokens = F.transform(rows, lambda r: F.array_append(F.coalesce(text_tokens(r["text"]), F.array().cast("array<string>")), F.lit("")))
        return F.array_distinct(F.flatten(tokens))

    landed = posts.repartition(tasks, "id_str").groupBy("id_str").agg(F.collect_set(F.struct("text", "flagged")).alias("rows"))
    marked = landed.select(words(F.col("rows")).alias("words"), words(F.filter("rows", lambda r: r["flagged"] == 1)).alias("spam"))
    def mark(column: Column, spam: int) -> Column:
        return F.transform(column, lambda w: F.struct(w.alias("word"), F.lit(spam).alias("spam")))

    each = F.explode(F.concat(mark(F.array_except("words", "spam"), 0), mark(F.col("spam"), 1)))
    return marked.select(each.alias("w")).groupBy("w.word").agg(F.count(F.lit(1)).alias("posts"), F.sum("w.spam").alias("spam_posts"))


def rate_words(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """How much each word of ``posts (id_str, text, flagged)`` marks spam:
    ``(word, posts, spam_posts, tracked, lift)``.

    A post counts once per word, however often it was landed, and as spam when any
    of its rows is flagged.  ``lift`` is the share of spam among the word's posts,
    divided by that among all posts; null without such posts or without spam.
    Terms that no post has appear with zero posts.
    """
    counts = word_counts(posts).checkpoint()
    every = counts.filter(F.col("word") == "").first()
    spam_share = every.spam_posts / every.posts if every else 0.0
    lift = F.when((F.col("posts") > 0) & F.lit(spam_share > 0), F.col("spam_posts") / F.col("posts") / F.lit(spam_share))
    tracked = normalised_terms(terms).select(F.col("term").alias("word"), F.lit(True).alias("tracked"))
    return (counts.filter(F.col("word") != "").join(tracked, "word", "full")
                  .fillna(0, ["posts", "spam_posts"]).fillna(False, ["tracked"])
                  .select("word", "posts", "spam_posts", "tracked", lift.alias("lift")))
