-- Scored rows whose id is among 100,000 ids drawn from md5('42:' || i).
WITH m AS (SELECT MAX(id) AS mx FROM scored_posts),
d AS (
  SELECT DISTINCT CAST(1 + FLOOR(CAST(CAST('0x' || SUBSTR(MD5('42:' || CAST(i AS VARCHAR)), 1, 15) AS BIGINT) AS DOUBLE)
                          / 1152921504606846976.0 * CAST(m.mx AS DOUBLE)) AS BIGINT) AS id
  FROM range(1, 100001) t(i), m
)
SELECT * FROM scored_posts WHERE id IN (SELECT id FROM d) ORDER BY id LIMIT 100000
