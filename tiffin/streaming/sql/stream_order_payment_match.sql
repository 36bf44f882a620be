-- uses: order_versions, payment_lines
SELECT
    order_key, update_ts AS closed_ts,
    count(DISTINCT event_id) AS payments, min(event_id) AS first_event_id
FROM order_versions
LEFT JOIN payment_lines
    ON order_id = order_key
    AND event_ts BETWEEN update_ts - INTERVAL 2 HOUR AND update_ts + INTERVAL 2 HOUR
WHERE order_status = 'CLOSED'
GROUP BY ALL
