-- The payment lines of closed orders, with the fee and the reward of each.
-- uses: payment_lines, dim_orders
SELECT *, round(product_cost * 0.25, 2) AS fee, product_cost - fee - bonus_payment AS reward
FROM payment_lines
JOIN dim_orders ON order_key = order_id
WHERE order_status = 'CLOSED'
