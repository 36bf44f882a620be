-- uses: order_versions
WITH
    stays AS (
        FROM order_versions
        WHERE order_status IS NOT NULL
        QUALIFY order_status
            IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_key ORDER BY update_ts)
    ),
    moves AS (
        SELECT
            order_key, order_status AS from_status, lead(order_status) OVER life AS to_status,
            epoch_us(lead(update_ts) OVER life) - epoch_us(update_ts) AS micros
        FROM stays
        WINDOW life AS (PARTITION BY order_key ORDER BY update_ts)
    )
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT order_key) AS order_count,
    list(micros ORDER BY micros)[(count(*) + 1) // 2] AS median_micros,
    list(micros ORDER BY micros)[(count(*) * 95 + 99) // 100] AS p95_micros,
    max(micros) AS max_micros
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
