-- uses: dim_orders, loaded_order_docs
SELECT
    v.order_key, v.update_ts,
    CASE
        WHEN earlier.order_key IS NULL THEN if(later.order_key IS NULL, 'held', 'inserted')
        ELSE if(later.order_key IS NULL, 'withdrawn', 'updated')
    END AS action,
    earlier.order_status AS old_status, later.order_status AS new_status
FROM order_versions v
JOIN current_marks ON layer = 'core' AND workflow_key = 'orders' AND v.update_ts > mark_ts
LEFT JOIN dim_orders later ON later.order_key = v.order_key
LEFT JOIN (
    WITH order_docs AS (FROM loaded_order_docs) FROM ({dim_orders})
) earlier ON earlier.order_key = v.order_key
WHERE v.is_latest
