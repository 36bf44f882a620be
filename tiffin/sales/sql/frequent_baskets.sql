-- uses: payment_lines
WITH
    items AS (
        SELECT DISTINCT order_id, product_id
        FROM payment_lines
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    ),
    pairs AS (
        SELECT order_id, [a.product_id, b.product_id] AS ids
        FROM items a JOIN items b USING (order_id)
        WHERE a.product_id < b.product_id
        QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
    )
SELECT
    array_to_string(ids, ',') AS products, len(ids)::INTEGER AS set_size, count(*) AS basket_count,
    count(*) / (SELECT count(DISTINCT order_id) FROM items) AS support
FROM (
    SELECT ids FROM pairs
    UNION ALL
    SELECT list_append(ids, product_id)
    FROM pairs JOIN items USING (order_id)
    WHERE product_id > ids[2]
)
GROUP BY ids
HAVING basket_count >= 5
