-- uses: payment_lines, dim_products, dim_orders
SELECT
    event_ts::DATE AS event_date, count(*) AS line_count,
    count(*) FILTER (order_key IS NULL) AS no_order,
    count(*) FILTER (known = 0) AS unknown_product,
    count(*) FILTER (known > 0 AND valid = 0) AS no_valid_version,
    count(*) FILTER (valid = 1) AS one_version,
    count(*) FILTER (valid > 1) AS several_versions
FROM (
    SELECT
        event_id, line_no, event_ts, order_id, count(p.product_id) AS known,
        count(*) FILTER (active_from < event_ts AND event_ts < active_to) AS valid
    FROM payment_lines l LEFT JOIN dim_products p ON p.product_id = l.product_id
    GROUP BY event_id, line_no, event_ts, order_id
)
LEFT JOIN dim_orders ON order_key = order_id
GROUP BY ALL
