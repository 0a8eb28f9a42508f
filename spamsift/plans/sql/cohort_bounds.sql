-- Dashboard axis ranges: largest words and hashtags, upper quartiles of tweets.
WITH c AS (
  SELECT CAST(is_polluter > 0.85 AS INTEGER) AS cohort, *
  FROM scored_posts WHERE is_polluter IS NOT NULL
), q AS (
  SELECT cohort, quantile_cont(CAST(num_tweets AS DOUBLE), 0.75) AS q3
  FROM c WHERE num_tweets IS NOT NULL GROUP BY cohort
)
SELECT (SELECT CAST(MAX(num_words) AS DOUBLE) FROM c) AS max_words,
       (SELECT CAST(MAX(num_hashtags) AS DOUBLE) FROM c) AS max_hashtags,
       (SELECT MAX(q3) FROM q) AS tweets_q3,
       (SELECT 2 * q3 FROM q WHERE cohort = 1) AS polluter_tweets_q3_x2
