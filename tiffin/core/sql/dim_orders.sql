-- uses: order_versions, dim_restaurants, dim_users
SELECT
    o.order_key, o.order_status, o.order_ts, u.user_id,
    r.restaurant_id, r.active_from AS restaurant_from
FROM order_versions o
JOIN dim_restaurants r
    ON r.restaurant_id = o.restaurant_id AND r.active_from < o.order_ts AND o.order_ts < r.active_to
LEFT JOIN dim_users u ON u.user_id = o.user_id
WHERE o.is_latest
