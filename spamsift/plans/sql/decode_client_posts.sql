-- Client-dialect lines decoded into wire-dialect post fields.
WITH a AS (
  SELECT line_id, CASE WHEN JSON_VALID(value) THEN value END AS v
  FROM stream_lines WHERE channel = 'client'
), o AS (
  SELECT line_id, CASE WHEN JSON_TYPE(v) = 'OBJECT' THEN v END AS obj FROM a
)
SELECT line_id,
       JSON_EXTRACT_STRING(obj, '$.id') AS id_str,
       JSON_EXTRACT_STRING(obj, '$.text') AS text,
       JSON_EXTRACT_STRING(obj, '$.user.screenName') AS screen_name,
       TRY_CAST(JSON_EXTRACT_STRING(obj, '$.user.followersCount') AS BIGINT) AS followers_count,
       TRY_CAST(JSON_EXTRACT_STRING(obj, '$.user.friendsCount') AS BIGINT) AS friends_count,
       TRY_CAST(JSON_EXTRACT_STRING(obj, '$.user.statusesCount') AS BIGINT) AS statuses_count,
       JSON_EXTRACT_STRING(obj, '$.user.description') AS description,
       LIST_TRANSFORM(
         FROM_JSON(JSON_EXTRACT(obj, '$.urlEntities'), '[{"url": "VARCHAR", "expandedURL": "VARCHAR"}]'),
         lambda e: {'url': e.url, 'expanded_url': e.expandedURL}) AS urls,
       obj IS NULL AS corrupt
FROM o
