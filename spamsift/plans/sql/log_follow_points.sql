-- Natural logs of followers and following per scored row with its cohort.
SELECT id, CAST(is_polluter > 0.85 AS INTEGER) AS cohort,
       CASE WHEN num_followers > 0 THEN LN(num_followers) END AS log_followers,
       CASE WHEN num_following > 0 THEN LN(num_following) END AS log_following
FROM scored_posts WHERE is_polluter IS NOT NULL
