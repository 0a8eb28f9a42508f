-- Distinct first short and expanded link pairs over all posts.
SELECT DISTINCT entities.urls[1].url AS tco, entities.urls[1].expanded_url AS link
FROM tweets WHERE entities.urls[1].url IS NOT NULL
