-- uses: dim_orders
SELECT
    restaurant_id, isodow(order_ts)::INTEGER AS weekday, hour(order_ts)::INTEGER AS hour,
    count(*) AS order_count,
    count(*) FILTER (order_status = 'CLOSED') AS closed_count,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_count,
    cancelled_count / nullif(closed_count + cancelled_count, 0) AS cancel_rate
FROM dim_orders
GROUP BY 1, 2, 3
