-- uses: user_versions
SELECT user_id, user_name, user_login
FROM user_versions
QUALIFY update_ts = max(update_ts) OVER (PARTITION BY user_id)
