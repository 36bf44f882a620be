-- uses: dim_products
SELECT
    r.restaurant_id, day::DATE AS snapshot_date, r.active_from AS restaurant_from,
    restaurant_name, count(product_id) AS product_count,
    min(product_price) AS min_price, max(product_price) AS max_price
FROM (
    SELECT *, unnest(generate_series(active_from::DATE, DATE '2024-02-29', INTERVAL 1 DAY)) AS day
    FROM dim_restaurants
) r
LEFT JOIN dim_products p ON p.restaurant_id = r.restaurant_id AND p.restaurant_from = r.active_from
WHERE r.active_from <= day AND day < r.active_to
GROUP BY ALL
