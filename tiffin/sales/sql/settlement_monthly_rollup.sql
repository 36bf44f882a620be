-- uses: settled_lines
SELECT
    CASE
        WHEN restaurant IS NULL THEN if(order_month IS NULL, 'total', 'month')
        ELSE if(order_month IS NULL, 'restaurant', 'restaurant_month')
    END AS level,
    coalesce(restaurant, 'ALL') AS restaurant_id, coalesce(order_month, 'ALL') AS month,
    count(DISTINCT order_key) AS distinct_orders, sum(quantity) AS quantity_sum,
    sum(product_cost) AS total_sum, sum(fee) AS fee_sum, sum(reward) AS reward_sum
FROM (
    SELECT *, restaurant_id AS restaurant, strftime(order_ts, '%Y-%m') AS order_month
    FROM settled_lines
)
GROUP BY CUBE (restaurant, order_month)
HAVING count(*) > 0
