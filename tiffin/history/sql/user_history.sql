-- uses: user_versions
SELECT
    user_id, min(update_ts) AS active_from,
    coalesce(
        lead(min(update_ts)) OVER (PARTITION BY user_id ORDER BY min(update_ts)), '2099-12-31'
    ) AS active_to,
    user_name, user_login, count(*) AS saves
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY update_ts)
            - row_number() OVER (PARTITION BY user_id, user_name, user_login ORDER BY update_ts)
            AS run
    FROM user_versions
)
GROUP BY user_id, user_name, user_login, run
