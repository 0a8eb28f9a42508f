"""Fixed schemas of the data the jobs read and write.

Posts arrive in two JSON dialects: the wire dialect (snake_case, nested
``user`` and ``entities``) and the client dialect (camelCase, numeric ids).
Both are read against explicit schemas, never inferred, so undeclared fields
are ignored and a changed payload cannot silently change column types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

URL_STRUCT = "STRUCT<url: STRING, expanded_url: STRING>"

# The declared wire-dialect post (one level of retweet nesting).
WIRE_POST_DDL = (
    "id_str STRING, created_at STRING, source STRING, favorited BOOLEAN, "
    "retweet_count INT, retweeted BOOLEAN, in_reply_to_screen_name STRING, "
    "retweeted_status STRUCT<text: STRING, user: STRUCT<screen_name: STRING, name: STRING>, "
    "retweet_count: INT>, "
    f"entities STRUCT<urls: ARRAY<{URL_STRUCT}>, "
    "user_mentions: ARRAY<STRUCT<screen_name: STRING, name: STRING>>, "
    "hashtags: ARRAY<STRUCT<text: STRING>>, "
    "media: ARRAY<STRUCT<type: STRING, url: STRING, expanded_url: STRING>>>, "
    "text STRING, "
    "user STRUCT<id_str: STRING, screen_name: STRING, name: STRING, created_at: STRING, "
    "url: STRING, friends_count: BIGINT, followers_count: BIGINT, statuses_count: BIGINT, "
    "verified: BOOLEAN, utc_offset: INT, time_zone: STRING, description: STRING, "
    "favourites_count: BIGINT, listed_count: BIGINT, withheld_in_countries: STRING, "
    "withheld_scope: STRING, "
    f"entities: STRUCT<url: STRUCT<urls: ARRAY<{URL_STRUCT}>>, "
    f"description: STRUCT<urls: ARRAY<{URL_STRUCT}>>>>, "
    "favorite_count INT, scopes STRUCT<followers: BOOLEAN>, "
    "withheld_in_countries ARRAY<STRING>, withheld_scope STRING"
)

# The client dialect: re-serialised client objects with camelCase names.
CLIENT_POST_DDL = (
    "id DECIMAL(38,0), text STRING, createdAt STRING, retweetCount INT, isRetweet BOOLEAN, "
    "user STRUCT<id: DECIMAL(38,0), name: STRING, screenName: STRING, followersCount: BIGINT, "
    "friendsCount: BIGINT, statusesCount: BIGINT, description: STRING, isVerified: BOOLEAN>, "
    "urlEntities ARRAY<STRUCT<url: STRING, expandedURL: STRING>>, "
    "hashtagEntities ARRAY<STRUCT<text: STRING>>"
)

# The per-day attribute table (default mode adds num_copies).
ATTRIBUTE_COLUMNS = [
    "user_id", "tweet_id", "tweet", "num_words", "created_ts", "user_created_ts",
    "tweet_created_ts", "screen_name", "name", "num_following", "num_followers",
    "num_tweets", "retweeted", "retweet_count", "num_urls", "num_mentions",
    "num_hashtags", "user_profile_url", "tweeted_urls",
]

# The scored history: sequence id, run index and run time, attributes, score.
SCORED_DDL = (
    "id BIGINT, index INT, row_created TIMESTAMP, user_id STRING, tweet_id STRING, "
    "tweet STRING, num_words INT, created_ts TIMESTAMP, user_created_ts STRING, "
    "tweet_created_ts STRING, screen_name STRING, name STRING, num_following BIGINT, "
    "num_followers BIGINT, num_tweets BIGINT, retweeted BOOLEAN, retweet_count INT, "
    "num_urls BIGINT, num_mentions BIGINT, num_hashtags BIGINT, user_profile_url STRING, "
    f"tweeted_urls ARRAY<{URL_STRUCT}>, is_polluter DOUBLE"
)
SCORED_COLUMNS = [
    "id", "index", "row_created", *ATTRIBUTE_COLUMNS, "is_polluter",
]

# Labelled posts, in file column order.
TRAINING_DDL = (
    "user_id STRING, tweet_id STRING, tweet STRING, tweet_created_at STRING, "
    "user_created_at STRING, collected_at STRING, num_following BIGINT, "
    "num_followers BIGINT, num_tweets BIGINT, screen_name_length INT, description_length INT"
)

# Labelled profiles, in file column order.
PROFILE_DDL = (
    "user_id STRING, created_at STRING, collected_at STRING, num_following BIGINT, "
    "num_followers BIGINT, num_tweets BIGINT, screen_name_length INT, description_length INT"
)

# Blocklist entries: a long link and an optional short link.
BLOCKLIST_DDL = "link STRING, tco STRING"

# Seed link sets: the short and expanded URL arrays of one post.
LINK_SET_DDL = "url ARRAY<STRING>, expanded_url ARRAY<STRING>"


def schema(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
