-- uses: settled_days
SELECT
    restaurant_id, day AS settlement_date,
    coalesce(sum(s.day_total) FILTER (day = s.settlement_date), 0) AS day_total,
    coalesce(sum(s.day_total) FILTER (day - s.settlement_date <= 6), 0) AS week_total,
    coalesce(sum(s.day_total) FILTER (day - s.settlement_date BETWEEN 7 AND 13), 0)
        AS previous_week_total,
    sum(s.day_reward) AS reward_to_date
FROM (
    SELECT restaurant_id, unnest(
        generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY)
    )::DATE AS day
    FROM settled_days
    GROUP BY restaurant_id
)
JOIN settled_days s USING (restaurant_id)
WHERE s.settlement_date <= day
GROUP BY restaurant_id, day
