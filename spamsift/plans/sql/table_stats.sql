-- Row count and id range of the scored history.
SELECT COUNT(*) AS rows, MIN(id) AS min_id, MAX(id) AS max_id, MAX(id) - MIN(id) + 1 AS id_span
FROM scored_posts
