-- Per landed post: true entity counts, likes, list count, scope and withheld flags.
SELECT DISTINCT id_str, CAST(TRY_STRPTIME(today_date, '%Y/%m/%d') AS DATE) AS day,
       CAST(COALESCE(LEN(entities.hashtags), 0) AS BIGINT) AS num_hashtags,
       CAST(COALESCE(LEN(entities.user_mentions), 0) AS BIGINT) AS num_mentions,
       CAST(COALESCE(LEN(entities.urls), 0) AS BIGINT) AS num_urls,
       CAST(COALESCE(LEN(entities.media), 0) AS BIGINT) AS num_media,
       favorite_count, "user".listed_count AS listed_count, scopes.followers AS followers_only,
       COALESCE(LIST_CONTAINS(withheld_in_countries, 'XX'), FALSE)
         OR COALESCE(LIST_CONTAINS(LIST_TRANSFORM(STRING_SPLIT("user".withheld_in_countries, ','), lambda x: TRIM(x)), 'XX'), FALSE)
         AS withheld_everywhere,
       COALESCE(LIST_CONTAINS(withheld_in_countries, 'XY'), FALSE)
         OR COALESCE(LIST_CONTAINS(LIST_TRANSFORM(STRING_SPLIT("user".withheld_in_countries, ','), lambda x: TRIM(x)), 'XY'), FALSE)
         AS withheld_dmca
FROM tweets
