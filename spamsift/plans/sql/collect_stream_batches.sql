-- Non-empty epoch-aligned five-minute batches of client lines.
WITH b AS (
  SELECT TO_TIMESTAMP(FLOOR(EPOCH(arrived_at) / 300) * 300) AS batch_start
  FROM stream_lines WHERE channel = 'client'
)
SELECT batch_start, STRFTIME(batch_start AT TIME ZONE 'UTC', '%Y/%m/%d') AS day, COUNT(*) AS lines
FROM b GROUP BY batch_start
