-- uses: order_versions, extract_marks
SELECT
    order_key, row_number() OVER (ORDER BY first_ts, order_key) AS id, first_ts,
    if(first_ts <= (SELECT mark_ts FROM extract_marks WHERE collection = 'orders'), 1, 2) AS load_no
FROM (SELECT order_key, min(update_ts) AS first_ts FROM order_versions GROUP BY ALL)
