-- uses: payment_lines, dim_products, dim_restaurants
SELECT
    l.event_id, l.line_no, l.product_id, l.event_ts,
    m.restaurant_id, m.restaurant_from, m.product_name, m.product_price
FROM payment_lines l
LEFT JOIN (
    SELECT p.*, r.active_to AS restaurant_to
    FROM dim_products p
    JOIN dim_restaurants r
        ON r.restaurant_id = p.restaurant_id AND r.active_from = p.restaurant_from
) m
    ON m.product_id = l.product_id
    AND m.restaurant_from <= l.event_ts AND l.event_ts < m.restaurant_to
QUALIFY row_number() OVER (
    PARTITION BY l.event_id, l.line_no ORDER BY m.restaurant_from DESC, m.restaurant_id
) = 1
