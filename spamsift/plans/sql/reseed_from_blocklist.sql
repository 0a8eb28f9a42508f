-- Blocklist links cleaned back into URL-log lines; repeats stay, empty results dropped.
SELECT link FROM (
  SELECT REGEXP_REPLACE(REPLACE(link, '\', ''), '[\r\n ]+$', '') AS link FROM blocklist WHERE link IS NOT NULL
) WHERE link <> ''
