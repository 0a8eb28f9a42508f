-- Every blocklist row plus every URL-log line with trailing CR/LF removed, repeats kept.
SELECT link, tco FROM blocklist
UNION ALL
SELECT REGEXP_REPLACE(link, '[\r\n]+$', '') AS link, NULL AS tco FROM url_log
