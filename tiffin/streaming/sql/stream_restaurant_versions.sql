-- uses: dim_products
SELECT
    r.restaurant_id, r.active_from, restaurant_name, r.active_to,
    count(product_id) AS product_count, coalesce(sum(product_price), 0) AS price_sum
FROM dim_restaurants r
LEFT JOIN dim_products p ON p.restaurant_id = r.restaurant_id AND p.restaurant_from = r.active_from
GROUP BY ALL
