-- uses: staged_restaurant_docs, staged_order_docs, staged_outbox, payment_lines, dim_orders
SELECT
    event_id, line_no, l.order_id, f.total_sum,
    if(o.order_key IS NULL, 'still_missing', 'repaired') AS outcome, o.order_status
FROM (
    WITH
        restaurant_docs AS (FROM staged_restaurant_docs),
        order_docs AS (FROM staged_order_docs),
        bonus_outbox AS (FROM staged_outbox)
    FROM ({fact_product_sales})
) f
JOIN payment_lines l USING (event_id, line_no)
LEFT JOIN dim_orders o ON o.order_key = l.order_id
WHERE f.order_key IS NULL
