-- uses: payment_lines, dim_orders
SELECT
    event_ts::DATE AS event_date,
    CASE
        WHEN kept.order_status = 'CLOSED' THEN 'settled'
        WHEN kept.order_key IS NOT NULL THEN 'not_closed'
        WHEN saved.order_key IS NOT NULL THEN 'order_held'
        ELSE 'order_unknown'
    END AS bucket,
    count(*) AS line_count, count(DISTINCT event_id) AS event_count,
    coalesce(sum(product_cost), 0) AS total_sum,
    coalesce(sum(bonus_payment), 0) AS bonus_payment_sum
FROM payment_lines
LEFT JOIN dim_orders kept ON kept.order_key = order_id
LEFT JOIN order_versions saved ON saved.order_key = order_id AND saved.is_latest
GROUP BY ALL
