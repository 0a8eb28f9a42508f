"""Per-day account attributes of landed posts.

The attribute table has one row per distinct (day, account state, links,
repost flags, text) among eligible posts: posts by unverified accounts that
are not reposts.  Repeated landings of the same post collapse into one row
whose representative is the earliest post (by parsed time, then numeric id).

The collapse is a single ``groupBy`` whose ``min_by`` aggregate is computed
partially on each map task before the shuffle, so an automated account that
posts the same texts over and over is reduced where it is read and never
concentrates its raw rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamsift.functions.text import space_pieces, token_count
from spamsift.functions.times import day_path, parse_day, parse_post_time

# Fields whose equality defines "the same post state" within a day.
GROUP_FIELDS = {
    "user_id": "user.id_str",
    "user_created_ts": "user.created_at",
    "user_profile_url": "user.url",
    "name": "user.name",
    "screen_name": "user.screen_name",
    "followers_count": "user.followers_count",
    "friends_count": "user.friends_count",
    "num_tweets": "user.statuses_count",
    "tweeted_urls": "entities.urls",
    "retweeted": "retweeted",
    "retweet_count": "retweet_count",
    "tweet": "text",
}


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Lift the account and entity fields used by the attribute table to
    top-level columns (``day`` is kept when present)."""
    keep = ["day"] if "day" in posts.columns else []
    return posts.select(
        *keep,
        *[F.col(src).alias(name) for name, src in GROUP_FIELDS.items()],
        F.col("id_str"), F.col("created_at"),
        F.col("entities.user_mentions").alias("_mentions"),
        F.col("entities.hashtags").alias("_hashtags"),
    )


def stamp_run(df: DataFrame, run_ts=None, column: str = "created_ts") -> DataFrame:
    """Adds the processing time as ``column`` (the current time when none is
    given) and its zero-padded ``run_day`` key ``yyyy/MM/dd`` (UTC)."""
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return df.withColumn(column, ts).withColumn("run_day", day_path(column))


def with_day(posts: DataFrame) -> DataFrame:
    """Adds ``day`` DATE from the landing folder key ``today_date``."""
    return posts.withColumn("day", parse_day("today_date"))


def eligible_posts(posts: DataFrame) -> DataFrame:
    """Posts by accounts known to be unverified that are not reposts.

    A null ``verified`` is excluded; the repost test is on ``retweeted_status``
    (the ``retweeted`` flag is unreliable).
    """
    return posts.filter((F.col("user.verified") == F.lit(False))
                        & F.col("retweeted_status").isNull())


def posts_for_days(posts: DataFrame, days) -> DataFrame:
    """Restrict to the given landing days (DATE values or ISO strings)."""
    wanted = posts.filter(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    if "today_date" not in posts.columns:
        return wanted
    # The same days as the landing folders spell them: this filter reaches the scan.
    parts = [str(d)[:10].split("-") for d in days]
    names = {f"{y}/{m}/{d}" for y, mm, dd in parts for m in (mm, str(int(mm))) for d in (dd, str(int(dd)))}
    return wanted.filter(F.col("today_date").isin(sorted(names)))


def _size0(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("bigint")


def post_attributes(posts: DataFrame, run_ts, compat: bool = False) -> DataFrame:
    """The attribute table of eligible posts (``posts`` must carry ``day``).

    Default mode maps friends to ``num_following`` and followers to
    ``num_followers``, counts words as whitespace tokens, counts URLs,
    mentions and hashtags of the representative post, and adds
    ``num_copies``.  ``compat=True`` reproduces the original job: the two
    follow counts swapped, words as single-space pieces, and entity counts
    that count the group's rows whose entity array is present.
    """
    keyed = flatten_posts(posts).withColumn("_ts", parse_post_time("created_at"))
    order_key = F.struct(
        F.col("_ts").isNull().alias("unreadable"),
        F.col("_ts").alias("ts"),
        F.col("id_str").try_cast("decimal(38,0)").alias("num_id"),
        F.col("id_str").alias("id_text"),
    )
    rep = F.struct(F.col("id_str"), F.col("created_at"),
                   F.col("_mentions"), F.col("_hashtags"))
    aggs = [F.min_by(rep, order_key).alias("_rep"), F.count(F.lit(1)).alias("_copies")]
    if compat:
        aggs += [F.count("tweeted_urls").alias("_n_urls"),
                 F.count("_mentions").alias("_n_mentions"),
                 F.count("_hashtags").alias("_n_hashtags")]
    grouped = keyed.groupBy("day", *GROUP_FIELDS.keys()).agg(*aggs)

    if compat:
        following, followers = F.col("followers_count"), F.col("friends_count")
        words = space_pieces("tweet")
        n_urls, n_mentions, n_hashtags = (F.col("_n_urls"), F.col("_n_mentions"),
                                          F.col("_n_hashtags"))
    else:
        following, followers = F.col("friends_count"), F.col("followers_count")
        words = token_count("tweet")
        n_urls = _size0(F.col("tweeted_urls"))
        n_mentions = _size0(F.col("_rep._mentions"))
        n_hashtags = _size0(F.col("_rep._hashtags"))

    cols = [
        F.col("user_id"), F.col("_rep.id_str").alias("tweet_id"), F.col("tweet"),
        words.alias("num_words"), F.lit(run_ts).cast("timestamp").alias("created_ts"),
        F.col("user_created_ts"), F.col("_rep.created_at").alias("tweet_created_ts"),
        F.col("screen_name"), F.col("name"),
        following.cast("bigint").alias("num_following"),
        followers.cast("bigint").alias("num_followers"),
        F.col("num_tweets").cast("bigint"), F.col("retweeted"), F.col("retweet_count"),
        n_urls.cast("bigint").alias("num_urls"),
        n_mentions.cast("bigint").alias("num_mentions"),
        n_hashtags.cast("bigint").alias("num_hashtags"),
        F.col("user_profile_url"), F.col("tweeted_urls"),
    ]
    if not compat:
        cols.append(F.col("_copies").alias("num_copies"))
    cols.append(F.col("day"))
    return grouped.select(*cols)


def post_features(compat: bool = False) -> dict[str, Column]:
    """The batch model's features read straight from a wire-dialect post,
    mapped as :func:`post_attributes` maps them.

    All of them are part of the attribute table's grouping key, so every post
    of a group has its group's feature values.
    """
    friends, followers = F.col("user.friends_count"), F.col("user.followers_count")
    return {
        "num_following": (followers if compat else friends).cast("bigint"),
        "num_followers": (friends if compat else followers).cast("bigint"),
        "num_tweets": F.col("user.statuses_count").cast("bigint"),
        "num_words": space_pieces("text") if compat else token_count("text"),
    }


def daily_attributes(posts: DataFrame, run_ts, compat: bool = False,
                     days=None) -> DataFrame:
    """Landed posts to attribute rows for the given days (all days if None)."""
    p = with_day(posts)
    if days is not None:
        p = posts_for_days(p, days)
    return post_attributes(eligible_posts(p), run_ts, compat=compat)


def _withheld(post_list: Column, user_list: Column, code: str) -> Column:
    in_post = F.coalesce(F.array_contains(post_list, code), F.lit(False))
    user_codes = F.transform(F.split(user_list, ","), lambda x: F.trim(x))
    in_user = F.coalesce(F.array_contains(user_codes, code), F.lit(False))
    return in_post | in_user


def extended_attributes(posts: DataFrame) -> DataFrame:
    """Planned attributes: true entity counts, likes, list count, scope and
    withheld flags (``XX`` withheld everywhere, ``XY`` withheld for DMCA).
    Identical output rows are kept once."""
    return with_day(posts).select(
        F.col("id_str"), F.col("day"),
        _size0(F.col("entities.hashtags")).alias("num_hashtags"),
        _size0(F.col("entities.user_mentions")).alias("num_mentions"),
        _size0(F.col("entities.urls")).alias("num_urls"),
        _size0(F.col("entities.media")).alias("num_media"),
        F.col("favorite_count"),
        F.col("user.listed_count").alias("listed_count"),
        F.col("scopes.followers").alias("followers_only"),
        _withheld(F.col("withheld_in_countries"), F.col("user.withheld_in_countries"),
                  "XX").alias("withheld_everywhere"),
        _withheld(F.col("withheld_in_countries"), F.col("user.withheld_in_countries"),
                  "XY").alias("withheld_dmca"),
    ).dropDuplicates()


def post_urls(posts: DataFrame) -> DataFrame:
    """Every expanded URL a post carries, with where it came from.

    Origins: ``post`` (the post's links), ``profile`` (the author's profile
    link) and ``description`` (links in the author's description).
    """
    empty = F.array().cast("array<struct<origin: string, url: string>>")

    def urls_of(array_col: str, origin: str) -> Column:
        tagged = F.transform(F.col(array_col),
                             lambda u: F.struct(F.lit(origin).alias("origin"),
                                                u["expanded_url"].alias("url")))
        return F.coalesce(tagged, empty)

    every = F.concat(urls_of("entities.urls", "post"),
                     urls_of("user.entities.url.urls", "profile"),
                     urls_of("user.entities.description.urls", "description"))
    return (posts.select(F.col("id_str").alias("tweet_id"), F.explode(every).alias("u"))
                 .select("tweet_id", "u.origin", "u.url")
                 .filter(F.col("url").isNotNull())
                 .dropDuplicates())


def first_links(posts: DataFrame) -> DataFrame:
    """Distinct (short link, expanded link) of each post's first URL."""
    first = F.get(F.col("entities.urls"), 0)
    return (posts.select(first["url"].alias("tco"), first["expanded_url"].alias("link"))
                 .filter(F.col("tco").isNotNull())
                 .dropDuplicates())
