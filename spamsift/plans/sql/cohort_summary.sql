-- Six-number summaries per cohort and measure; quartiles interpolate linearly.
WITH c AS (
  SELECT CAST(is_polluter > 0.85 AS INTEGER) AS cohort, *
  FROM scored_posts WHERE is_polluter IS NOT NULL
), l AS (
  SELECT cohort, 'num_words' AS measure, CAST(num_words AS DOUBLE) AS value FROM c
  UNION ALL SELECT cohort, 'num_tweets', CAST(num_tweets AS DOUBLE) FROM c
  UNION ALL SELECT cohort, 'num_mentions', CAST(num_mentions AS DOUBLE) FROM c
  UNION ALL SELECT cohort, 'num_hashtags', CAST(num_hashtags AS DOUBLE) FROM c
)
SELECT cohort, measure, MIN(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, AVG(value) AS mean,
       quantile_cont(value, 0.75) AS q3, MAX(value) AS max
FROM l WHERE value IS NOT NULL
GROUP BY cohort, measure
