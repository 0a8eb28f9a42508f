-- Least squares of following on followers per cohort of the scored history.
WITH c AS (
  SELECT CAST(is_polluter > 0.85 AS INTEGER) AS cohort,
         CAST(num_following AS DOUBLE) AS y, CAST(num_followers AS DOUBLE) AS x
  FROM scored_posts
  WHERE is_polluter IS NOT NULL AND num_following IS NOT NULL AND num_followers IS NOT NULL
)
SELECT cohort,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_R2(y, x) END AS r2,
       COUNT(*) AS n
FROM c GROUP BY cohort
