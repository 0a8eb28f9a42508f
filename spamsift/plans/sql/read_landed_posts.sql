-- Agent lines parsed against the post fields: corrupt when not one JSON
-- object, a post when valid with an id_str; post fields only for posts.
WITH a AS (
  SELECT line_id, STRFTIME(arrived_at AT TIME ZONE 'UTC', '%Y/%m/%d') AS day,
         CASE WHEN JSON_VALID(value) THEN value END AS v
  FROM stream_lines WHERE channel = 'agent'
), o AS (
  SELECT line_id, day, CASE WHEN JSON_TYPE(v) = 'OBJECT' THEN v END AS obj FROM a
), p AS (
  SELECT *, obj IS NOT NULL AND JSON_EXTRACT_STRING(obj, '$.id_str') IS NOT NULL AS is_post FROM o
)
SELECT line_id, day,
       CASE WHEN is_post THEN JSON_EXTRACT_STRING(obj, '$.id_str') END AS id_str,
       CASE WHEN is_post THEN JSON_EXTRACT_STRING(obj, '$.created_at') END AS created_at,
       CASE WHEN is_post THEN JSON_EXTRACT_STRING(obj, '$.user.id_str') END AS user_id,
       CASE WHEN is_post THEN JSON_EXTRACT_STRING(obj, '$.user.screen_name') END AS screen_name,
       CASE WHEN is_post THEN JSON_EXTRACT_STRING(obj, '$.text') END AS text,
       obj IS NULL AS corrupt, is_post
FROM p
