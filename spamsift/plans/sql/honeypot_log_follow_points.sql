-- Natural logs of followers and following per complete labelled profile.
SELECT user_id,
       CASE class_file WHEN 'content_polluters' THEN 1 WHEN 'legitimate_users' THEN 0 END AS cohort,
       CASE WHEN num_followers > 0 THEN LN(num_followers) END AS log_followers,
       CASE WHEN num_following > 0 THEN LN(num_following) END AS log_following
FROM honeypot_profiles
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND collected_at IS NOT NULL
  AND num_following IS NOT NULL AND num_followers IS NOT NULL AND num_tweets IS NOT NULL
  AND screen_name_length IS NOT NULL AND description_length IS NOT NULL AND class_file IS NOT NULL
