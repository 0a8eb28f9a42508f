-- Client batches in time order up to the first whose running total exceeds 100,000.
WITH b AS (
  SELECT TO_TIMESTAMP(FLOOR(EPOCH(arrived_at) / 300) * 300) AS batch_start, COUNT(*) AS lines
  FROM stream_lines WHERE channel = 'client' GROUP BY 1
), r AS (
  SELECT *, SUM(lines) OVER (ORDER BY batch_start) AS running_total FROM b
)
SELECT batch_start, lines, CAST(running_total AS BIGINT) AS running_total
FROM r WHERE running_total - lines <= 100000
