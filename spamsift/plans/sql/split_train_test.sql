-- 70/30 split of labelled posts by md5('42:' || tweet_id) over 2^32.
SELECT tweet_id, user_id,
       CASE WHEN CAST(CAST('0x' || SUBSTR(MD5('42:' || tweet_id), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM honeypot_tweets
