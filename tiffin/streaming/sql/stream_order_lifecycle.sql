-- uses: order_versions
SELECT
    order_key, min(update_ts) AS first_ts,
    min(update_ts) FILTER (order_status IN ('CLOSED', 'CANCELLED')) AS finished_ts,
    count(*) AS version_count, max(order_status) FILTER (is_latest) AS order_status,
    CASE
        WHEN finished_ts <= first_ts + INTERVAL 2 HOUR THEN 'on_time'
        WHEN finished_ts IS NOT NULL THEN 'slow'
        WHEN (SELECT max(update_ts) FROM order_versions) > first_ts + INTERVAL 2 HOUR THEN 'stuck'
        ELSE 'running'
    END AS state
FROM order_versions
GROUP BY order_key
