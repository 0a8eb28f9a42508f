-- Per account: rows and the mean of each numeric column of the scored history.
SELECT user_id, COUNT(*) AS rows,
       AVG(num_words) AS num_words, AVG(num_following) AS num_following,
       AVG(num_followers) AS num_followers, AVG(num_tweets) AS num_tweets,
       AVG(retweet_count) AS retweet_count, AVG(num_urls) AS num_urls,
       AVG(num_mentions) AS num_mentions, AVG(num_hashtags) AS num_hashtags,
       AVG(is_polluter) AS is_polluter
FROM scored_posts GROUP BY user_id
