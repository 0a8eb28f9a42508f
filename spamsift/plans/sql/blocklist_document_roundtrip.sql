-- The merged blocklist as published in its JSON document and read back.
SELECT DISTINCT link, tco FROM (
  SELECT link, tco FROM blocklist
  UNION ALL
  SELECT link, NULL AS tco FROM (
    SELECT REGEXP_REPLACE(REPLACE(link, '\', ''), '[\r\n ]+$', '') AS link FROM url_log
  ) WHERE link IS NOT NULL AND link <> ''
)
