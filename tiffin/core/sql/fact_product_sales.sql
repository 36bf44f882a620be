-- uses: payment_lines, dim_products, dim_orders
SELECT
    l.event_id, l.line_no, p.product_id,
    p.restaurant_id AS product_restaurant_id, p.restaurant_from AS product_restaurant_from,
    o.order_key, l.quantity AS count, l.price, l.product_cost AS total_sum,
    l.bonus_payment, l.bonus_grant
FROM payment_lines l
LEFT JOIN dim_orders o ON o.order_key = l.order_id
LEFT JOIN dim_products p
    ON p.product_id = l.product_id AND p.active_from < l.event_ts AND l.event_ts < p.active_to
QUALIFY row_number() OVER (
    PARTITION BY l.event_id, l.line_no ORDER BY p.restaurant_from DESC, p.restaurant_id
) = 1
