-- uses: fact_product_sales, dim_timestamps
SELECT
    f.event_id, f.line_no, f.count, f.price, f.total_sum, f.bonus_payment, f.bonus_grant,
    p.product_id, p.product_name, p.product_price, o.order_key, o.order_status,
    u.user_login, r.restaurant_name, t.date AS order_date, t.time AS order_time
FROM fact_product_sales f
LEFT JOIN dim_products p
    ON p.product_id = f.product_id
    AND p.restaurant_id = f.product_restaurant_id
    AND p.restaurant_from = f.product_restaurant_from
LEFT JOIN dim_orders o ON o.order_key = f.order_key
LEFT JOIN dim_users u ON u.user_id = o.user_id
LEFT JOIN dim_restaurants r
    ON r.restaurant_id = o.restaurant_id AND r.active_from = o.restaurant_from
LEFT JOIN dim_timestamps t ON t.ts = o.order_ts
