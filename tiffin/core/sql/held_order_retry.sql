-- uses: staged_restaurant_docs, dim_orders
WITH earlier AS (WITH restaurant_docs AS (FROM staged_restaurant_docs) FROM ({dim_orders}))
SELECT
    order_key, o.restaurant_id, o.order_ts, o.order_status,
    earlier.restaurant_from AS old_restaurant_from, later.restaurant_from AS new_restaurant_from,
    CASE
        WHEN old_restaurant_from IS NULL
        THEN if(new_restaurant_from IS NULL, 'still_held', 'released')
        ELSE if(new_restaurant_from IS NULL, 'withdrawn', 'moved')
    END AS outcome
FROM order_versions o
LEFT JOIN earlier USING (order_key)
LEFT JOIN dim_orders later USING (order_key)
WHERE is_latest AND (earlier.restaurant_from = later.restaurant_from) IS NOT TRUE
