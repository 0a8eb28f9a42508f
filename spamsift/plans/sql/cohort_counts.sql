-- Rows per cohort (1: score strictly above 0.85, 0: at or below) of the scored history.
SELECT CAST(is_polluter > 0.85 AS INTEGER) AS cohort, COUNT(*) AS rows
FROM scored_posts
WHERE is_polluter IS NOT NULL
GROUP BY 1
