-- The newest scored row by creation time, ties to the larger id.
SELECT * FROM scored_posts ORDER BY created_ts DESC NULLS LAST, id DESC LIMIT 1
