-- Least squares of followers on following per class of complete labelled profiles.
WITH c AS (
  SELECT CASE class_file WHEN 'content_polluters' THEN 1 WHEN 'legitimate_users' THEN 0 END AS cohort,
         CAST(num_followers AS DOUBLE) AS y, CAST(num_following AS DOUBLE) AS x
  FROM honeypot_profiles
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND collected_at IS NOT NULL
    AND num_following IS NOT NULL AND num_followers IS NOT NULL AND num_tweets IS NOT NULL
    AND screen_name_length IS NOT NULL AND description_length IS NOT NULL AND class_file IS NOT NULL
)
SELECT cohort,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_R2(y, x) END AS r2,
       COUNT(*) AS n
FROM c GROUP BY cohort
