-- uses: order_versions
SELECT
    ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day,
    printf('%02d:%02d:%02d', seconds // 3600, seconds // 60 % 60, seconds % 60) AS time,
    ts::DATE AS date
FROM (
    SELECT DISTINCT order_ts AS ts, (epoch_us(order_ts::TIME) + 500000) // 1000000 AS seconds
    FROM order_versions
    WHERE order_ts > TIMESTAMP '1980-01-01'
)
