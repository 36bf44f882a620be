-- uses: dim_products
SELECT
    a.product_id, a.restaurant_id AS restaurant_a, a.restaurant_from AS from_a,
    b.restaurant_id AS restaurant_b, b.restaurant_from AS from_b,
    greatest(a.active_from, b.active_from) AS overlap_from,
    least(a.active_to, b.active_to) AS overlap_to,
    a.product_price IS DISTINCT FROM b.product_price AS price_differs
FROM dim_products a
JOIN dim_products b ON a.product_id = b.product_id AND a.restaurant_id < b.restaurant_id
WHERE overlap_from < overlap_to
