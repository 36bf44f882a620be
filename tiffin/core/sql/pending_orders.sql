-- uses: dim_orders
SELECT
    order_key, restaurant_id, order_ts, order_status,
    CASE
        WHEN order_ts IS NULL THEN 'no_date'
        WHEN restaurant_id IS NULL THEN 'no_restaurant'
        WHEN starts IS NULL THEN 'unknown_restaurant'
        WHEN order_ts < list_min(starts) THEN 'before_first_version'
        WHEN list_contains(starts, order_ts) THEN 'on_boundary'
        ELSE 'after_last_version'
    END AS reason
FROM order_versions
ANTI JOIN dim_orders USING (order_key)
LEFT JOIN (
    SELECT restaurant_id, list(active_from) AS starts FROM dim_restaurants GROUP BY ALL
) USING (restaurant_id)
WHERE is_latest
