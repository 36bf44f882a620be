-- uses: payment_lines
SELECT
    time_bucket(INTERVAL 15 MINUTE, event_ts) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(DISTINCT event_id) AS event_count, count(*) AS line_count,
    coalesce(sum(product_cost), 0) AS total_sum,
    coalesce(sum(bonus_payment), 0) AS bonus_payment_sum,
    coalesce(sum(bonus_grant), 0) AS bonus_grant_sum,
    coalesce(sum(round(product_cost * 0.25, 2)), 0) AS fee_sum
FROM payment_lines
GROUP BY window_start
