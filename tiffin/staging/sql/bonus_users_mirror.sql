SELECT
    id,
    if(newest.id IS NULL, earlier.order_user_id, newest.order_user_id) AS order_user_id,
    earlier.order_user_id AS previous_user_id,
    CASE
        WHEN earlier.id IS NULL THEN 'inserted'
        WHEN newest.id IS NULL THEN 'retained'
        WHEN earlier.order_user_id IS DISTINCT FROM newest.order_user_id THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (FROM bonus_users WHERE pulled_ts = (SELECT max(pulled_ts) FROM bonus_users)) newest
FULL JOIN (
    FROM bonus_users
    WHERE pulled_ts < (SELECT max(pulled_ts) FROM bonus_users)
    QUALIFY pulled_ts = max(pulled_ts) OVER (PARTITION BY id)
) earlier USING (id)
