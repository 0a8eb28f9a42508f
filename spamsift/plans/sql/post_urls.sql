-- Every expanded URL of a post's links, its author's profile and description.
SELECT DISTINCT tweet_id, origin, url FROM (
  SELECT id_str AS tweet_id, 'post' AS origin, UNNEST(LIST_TRANSFORM(entities.urls, lambda u: u.expanded_url)) AS url FROM tweets
  UNION ALL
  SELECT id_str, 'profile', UNNEST(LIST_TRANSFORM("user".entities.url.urls, lambda u: u.expanded_url)) FROM tweets
  UNION ALL
  SELECT id_str, 'description', UNNEST(LIST_TRANSFORM("user".entities.description.urls, lambda u: u.expanded_url)) FROM tweets
) WHERE url IS NOT NULL
