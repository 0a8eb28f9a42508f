-- Scored rows kept when md5('42:' || id) maps below 0.1.
SELECT * FROM scored_posts
WHERE CAST(CAST('0x' || SUBSTR(MD5('42:' || CAST(id AS VARCHAR)), 1, 15) AS BIGINT) AS DOUBLE)
      / 1152921504606846976.0 < 0.1
