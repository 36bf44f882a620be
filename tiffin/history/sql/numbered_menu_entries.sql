-- Products with the exact interval and the running number of their restaurant version.
-- uses: dim_products
SELECT r.*, product_id, product_name, product_price
FROM (
    SELECT
        restaurant_id, active_from, active_to, row_number() OVER history AS version_no,
        lead(active_from) OVER history AS replaced_ts
    FROM dim_restaurants
    WINDOW history AS (PARTITION BY restaurant_id ORDER BY active_from)
) r
JOIN dim_products p ON p.restaurant_id = r.restaurant_id AND p.restaurant_from = r.active_from
