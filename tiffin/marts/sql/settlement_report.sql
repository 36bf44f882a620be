-- uses: settled_lines
SELECT
    l.restaurant_id, restaurant_from, order_ts::DATE AS settlement_date, restaurant_name,
    sum(quantity) AS orders_count,
    sum(product_cost) AS orders_total_sum,
    sum(bonus_payment) AS orders_bonus_payment_sum,
    sum(bonus_grant) AS orders_bonus_granted_sum,
    sum(fee) AS order_processing_fee,
    sum(reward) AS restaurant_reward_sum
FROM settled_lines l
JOIN dim_restaurants r ON r.restaurant_id = l.restaurant_id AND r.active_from = l.restaurant_from
GROUP BY ALL
