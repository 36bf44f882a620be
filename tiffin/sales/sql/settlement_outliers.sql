-- uses: settled_days
SELECT
    restaurant_id, settlement_date, day_total, median_total,
    quantile_disc(abs(day_total - median_total), 0.5) OVER (PARTITION BY restaurant_id)
        AS median_deviation
FROM (
    SELECT *, quantile_disc(day_total, 0.5) OVER (PARTITION BY restaurant_id) AS median_total
    FROM settled_days
    QUALIFY count(*) OVER (PARTITION BY restaurant_id) >= 10
)
QUALIFY median_deviation > 0 AND abs(day_total - median_total) > 5 * median_deviation
