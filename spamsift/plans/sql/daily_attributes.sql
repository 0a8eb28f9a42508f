-- Per-day attribute rows of eligible posts, collapsed over repeats; the
-- representative is the earliest post by parsed time, then numeric id.
WITH p AS (
  SELECT *, CAST(TRY_STRPTIME(today_date, '%Y/%m/%d') AS DATE) AS day,
         TRY_STRPTIME(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
         TRY_CAST(id_str AS DECIMAL(38, 0)) AS nid
  FROM tweets
  WHERE "user".verified = FALSE AND retweeted_status IS NULL
), r AS (
  SELECT *,
         ROW_NUMBER() OVER g AS rn, COUNT(*) OVER w AS copies
  FROM p
  WINDOW w AS (
    PARTITION BY day, "user".id_str, "user".created_at, "user".url, "user".name, "user".screen_name,
                 "user".followers_count, "user".friends_count, "user".statuses_count, entities.urls,
                 retweeted, retweet_count, text),
         g AS (w ORDER BY ts IS NULL, ts, nid, id_str)
)
SELECT "user".id_str AS user_id, id_str AS tweet_id, text AS tweet,
       CAST(LEN(REGEXP_EXTRACT_ALL(text, '[^ \t\n\r\f\v]+')) AS INTEGER) AS num_words,
       TIMESTAMP '2026-03-16 12:00:00' AS created_ts,
       "user".created_at AS user_created_ts, created_at AS tweet_created_ts,
       "user".screen_name AS screen_name, "user".name AS name,
       "user".friends_count AS num_following, "user".followers_count AS num_followers,
       "user".statuses_count AS num_tweets, retweeted, retweet_count,
       CAST(COALESCE(LEN(entities.urls), 0) AS BIGINT) AS num_urls,
       CAST(COALESCE(LEN(entities.user_mentions), 0) AS BIGINT) AS num_mentions,
       CAST(COALESCE(LEN(entities.hashtags), 0) AS BIGINT) AS num_hashtags,
       "user".url AS user_profile_url, entities.urls AS tweeted_urls,
       copies AS num_copies, day
FROM r WHERE rn = 1
