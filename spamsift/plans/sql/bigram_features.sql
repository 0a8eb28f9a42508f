-- Overlapping character bigram counts per distinct post text.
WITH p AS (SELECT DISTINCT id_str, text FROM tweets WHERE text IS NOT NULL),
b AS (
  SELECT id_str, text, SUBSTRING(text, i, 2) AS bigram
  FROM p, RANGE(1, LENGTH(text)) t(i)
)
SELECT id_str, text, bigram, COUNT(*) AS count FROM b GROUP BY ALL
