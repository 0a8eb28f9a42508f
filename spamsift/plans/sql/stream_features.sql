-- Six stream features per client post line with a numeric id.
WITH a AS (
  SELECT line_id, CASE WHEN JSON_VALID(value) THEN value END AS v
  FROM stream_lines WHERE channel = 'client'
), o AS (
  SELECT line_id, CASE WHEN JSON_TYPE(v) = 'OBJECT' THEN v END AS obj FROM a
), c AS (
  SELECT line_id, obj FROM o
  WHERE JSON_TYPE(obj, '$.id') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
)
SELECT line_id, JSON_EXTRACT_STRING(obj, '$.id') AS tweet_id,
       TRY_CAST(JSON_EXTRACT_STRING(obj, '$.user.friendsCount') AS BIGINT) AS num_following,
       TRY_CAST(JSON_EXTRACT_STRING(obj, '$.user.followersCount') AS BIGINT) AS num_followers,
       TRY_CAST(JSON_EXTRACT_STRING(obj, '$.user.statusesCount') AS BIGINT) AS num_tweets,
       CAST(COALESCE(LENGTH(JSON_EXTRACT_STRING(obj, '$.user.screenName')), 0) AS INTEGER) AS screen_name_length,
       CAST(COALESCE(LENGTH(JSON_EXTRACT_STRING(obj, '$.user.description')), 0) AS INTEGER) AS description_length,
       CAST(LEN(STRING_SPLIT(JSON_EXTRACT_STRING(obj, '$.text'), ' ')) AS INTEGER) AS num_words
FROM c
