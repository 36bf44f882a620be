-- uses: dim_orders, payment_lines
SELECT order_key, restaurant_id, restaurant_from, order_ts
FROM dim_orders
WHERE order_status = 'CLOSED' AND NOT EXISTS (FROM payment_lines WHERE order_id = order_key)
