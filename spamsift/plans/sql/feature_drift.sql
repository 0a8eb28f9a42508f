-- Per day and feature of the attribute rows: mean, and the largest gap between
-- the shares of daily and of training values up to any number.
WITH rows_of_day AS (
  SELECT DISTINCT CAST(TRY_STRPTIME(today_date, '%Y/%m/%d') AS DATE) AS day, "user".id_str, "user".created_at,
         "user".url, "user".name, "user".screen_name, "user".followers_count AS num_followers,
         "user".friends_count AS num_following, "user".statuses_count AS num_tweets, entities.urls AS urls,
         retweeted, retweet_count, text, LEN(REGEXP_EXTRACT_ALL(text, '[^ \t\n\r\f\v]+')) AS num_words
  FROM tweets WHERE "user".verified = FALSE AND retweeted_status IS NULL
), training_rows AS (
  SELECT num_following, num_followers, num_tweets, LEN(REGEXP_EXTRACT_ALL(tweet, '[^ \t\n\r\f\v]+')) AS num_words
  FROM honeypot_tweets
  WHERE source_file IN ('polluter_data', 'legit_data') AND tweet IS NOT NULL
    AND num_following IS NOT NULL AND num_followers IS NOT NULL AND num_tweets IS NOT NULL
), daily AS (
  SELECT day, UNNEST(['num_following', 'num_followers', 'num_tweets', 'num_words']) AS feature,
         UNNEST([num_following, num_followers, num_tweets, num_words]) AS x
  FROM rows_of_day
), training AS (
  SELECT UNNEST(['num_following', 'num_followers', 'num_tweets', 'num_words']) AS feature,
         UNNEST([num_following, num_followers, num_tweets, num_words]) AS x
  FROM training_rows
), every AS (
  SELECT day, feature, x, 1 AS d, 0 AS t FROM daily WHERE x IS NOT NULL
  UNION ALL
  SELECT day, feature, x, 0, 1 FROM training JOIN (SELECT DISTINCT day, feature FROM daily WHERE x IS NOT NULL) USING (feature)
), shares AS (
  SELECT *, SUM(d) OVER upto / SUM(d) OVER whole - SUM(t) OVER upto / SUM(t) OVER whole AS gap
  FROM every
  WINDOW whole AS (PARTITION BY day, feature), upto AS (PARTITION BY day, feature ORDER BY x)
)
SELECT day, feature, CAST(SUM(d) AS BIGINT) AS rows, AVG(x) FILTER (d = 1) AS mean,
       AVG(x) FILTER (t = 1) AS training_mean, MAX(ABS(gap)) AS distance
FROM shares GROUP BY day, feature
