-- uses: settlement_report, staged_settlement_report
SELECT
    restaurant_id, settlement_date,
    coalesce(sum(restaurant_reward_sum) FILTER (sign = -1), 0) AS old_reward,
    coalesce(sum(restaurant_reward_sum) FILTER (sign = 1), 0) AS new_reward,
    coalesce(sum(sign * orders_total_sum), 0) AS total_change,
    coalesce(sum(sign * order_processing_fee), 0) AS fee_change,
    new_reward - old_reward AS reward_change
FROM (
    SELECT *, -1 AS sign FROM staged_settlement_report UNION ALL SELECT *, 1 FROM settlement_report
)
WHERE settlement_date < (SELECT mark_ts::DATE FROM extract_marks WHERE collection = 'orders')
GROUP BY restaurant_id, settlement_date
HAVING total_change <> 0 OR fee_change <> 0 OR reward_change <> 0
