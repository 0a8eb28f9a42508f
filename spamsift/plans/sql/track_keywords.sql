-- Lines whose JSON text contains a tracked term as a whole token, ignoring case.
WITH terms AS (
  SELECT DISTINCT LOWER(TRIM(term)) AS term FROM tracked_terms WHERE LOWER(TRIM(term)) <> ''
), a AS (
  SELECT line_id, CASE WHEN JSON_VALID(value) THEN value END AS v FROM stream_lines
), o AS (
  SELECT line_id, CASE WHEN JSON_TYPE(v) = 'OBJECT' THEN v END AS obj FROM a
), posts AS (
  SELECT line_id, JSON_EXTRACT_STRING(obj, '$.text') AS text FROM o
), toks AS (
  SELECT line_id, UNNEST(REGEXP_SPLIT_TO_ARRAY(LOWER(text), '[^\p{L}\p{Nd}_]+')) AS tok
  FROM posts WHERE text IS NOT NULL
)
SELECT line_id, LIST_SORT(LIST(DISTINCT tok)) AS matched
FROM toks JOIN terms ON tok = term
GROUP BY line_id
