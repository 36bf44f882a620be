-- The settlement report summed over each restaurant's versions.
-- uses: settlement_report
SELECT
    restaurant_id, settlement_date,
    coalesce(sum(orders_total_sum), 0) AS day_total,
    coalesce(sum(restaurant_reward_sum), 0) AS day_reward
FROM settlement_report
GROUP BY ALL
