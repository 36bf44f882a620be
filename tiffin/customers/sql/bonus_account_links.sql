-- uses: bonus_users_mirror, dim_users
SELECT
    coalesce(u.user_id, order_user_id) AS user_id, user_login,
    count(id) AS account_count, min(id) AS first_account_id,
    CASE
        WHEN count(u.user_id) = 0 THEN 'unknown_user'
        WHEN count(id) = 0 THEN 'no_account'
        WHEN count(id) = 1 THEN 'linked'
        ELSE 'several_accounts'
    END AS link_state
FROM dim_users u
FULL JOIN (FROM bonus_users_mirror WHERE order_user_id IS NOT NULL) ON order_user_id = u.user_id
GROUP BY 1, 2
