-- Tukey box-plot statistics of words and tweets per cohort.
WITH c AS (
  SELECT CAST(is_polluter > 0.85 AS INTEGER) AS cohort, *
  FROM scored_posts WHERE is_polluter IS NOT NULL
), l AS (
  SELECT cohort, 'num_words' AS measure, CAST(num_words AS DOUBLE) AS value FROM c WHERE num_words IS NOT NULL
  UNION ALL SELECT cohort, 'num_tweets', CAST(num_tweets AS DOUBLE) FROM c WHERE num_tweets IS NOT NULL
), o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cohort, measure ORDER BY value) AS r,
         COUNT(*) OVER (PARTITION BY cohort, measure) AS n
  FROM l
), h AS (
  SELECT cohort, measure,
         AVG(value) FILTER (WHERE r = FLOOR(FLOOR((n + 3) / 2) / 2) OR r = CEIL(FLOOR((n + 3) / 2) / 2)) AS lower_hinge,
         AVG(value) FILTER (WHERE r = n + 1 - FLOOR(FLOOR((n + 3) / 2) / 2) OR r = n + 1 - CEIL(FLOOR((n + 3) / 2) / 2)) AS upper_hinge,
         quantile_cont(value, 0.5) AS median
  FROM o GROUP BY cohort, measure
), w AS (
  SELECT l.cohort, l.measure, h.lower_hinge, h.median, h.upper_hinge,
         MIN(value) FILTER (WHERE value >= h.lower_hinge - 1.5 * (h.upper_hinge - h.lower_hinge)) AS lower_whisker,
         MAX(value) FILTER (WHERE value <= h.upper_hinge + 1.5 * (h.upper_hinge - h.lower_hinge)) AS upper_whisker
  FROM l JOIN h USING (cohort, measure)
  GROUP BY l.cohort, l.measure, h.lower_hinge, h.median, h.upper_hinge
)
SELECT w.cohort, w.measure, lower_whisker, lower_hinge, median, upper_hinge, upper_whisker,
       COUNT(*) FILTER (WHERE l.value < lower_whisker OR l.value > upper_whisker) AS outliers
FROM w JOIN l USING (cohort, measure)
GROUP BY w.cohort, w.measure, lower_whisker, lower_hinge, median, upper_hinge, upper_whisker
