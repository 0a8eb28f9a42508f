-- Token-based and start-anchored word, hashtag, URL and mention counts of labelled posts.
WITH t AS (
  SELECT tweet_id, source_file, tweet, REGEXP_EXTRACT_ALL(tweet, '[^ \t\n\r\f\v]+') AS toks
  FROM honeypot_tweets
)
SELECT tweet_id,
       CASE source_file WHEN 'polluter_data' THEN 1 WHEN 'legit_data' THEN 0 END AS label,
       CAST(LEN(toks) AS INTEGER) AS num_words,
       CAST(LEN(LIST_FILTER(toks, lambda x: STARTS_WITH(x, '#'))) AS INTEGER) AS num_hashtags,
       CAST(LEN(LIST_FILTER(toks, lambda x: STARTS_WITH(x, 'http') OR STARTS_WITH(x, 'www'))) AS INTEGER) AS num_urls,
       CAST(LEN(LIST_FILTER(toks, lambda x: STARTS_WITH(x, '@'))) AS INTEGER) AS num_mentions,
       CASE WHEN tweet IS NULL THEN NULL WHEN STARTS_WITH(tweet, '#') THEN 1 ELSE 0 END AS hashtag_anchored,
       CASE WHEN tweet IS NULL THEN NULL WHEN STARTS_WITH(tweet, 'http') OR STARTS_WITH(tweet, 'www') THEN 1 ELSE 0 END AS url_anchored,
       CASE WHEN tweet IS NULL THEN NULL WHEN STARTS_WITH(tweet, '@') THEN 1 ELSE 0 END AS mention_anchored
FROM t
