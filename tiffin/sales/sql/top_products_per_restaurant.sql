-- uses: settled_lines, dim_products
SELECT
    restaurant_id, month,
    row_number() OVER (PARTITION BY restaurant_id, month ORDER BY revenue DESC, product_id)::INTEGER
        AS place,
    product_id, product_name, revenue, quantity_sum
FROM (
    SELECT
        restaurant_id, strftime(order_ts, '%Y-%m') AS month, product_id,
        coalesce(sum(product_cost), 0) AS revenue, coalesce(sum(quantity), 0) AS quantity_sum
    FROM settled_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT restaurant_id, product_id, last(product_name ORDER BY restaurant_from) AS product_name
    FROM dim_products
    GROUP BY restaurant_id, product_id
) USING (restaurant_id, product_id)
QUALIFY place <= 5
