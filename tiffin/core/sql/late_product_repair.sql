-- uses: staged_restaurant_docs, fact_product_sales
WITH earlier AS (WITH restaurant_docs AS (FROM staged_restaurant_docs) FROM ({fact_product_sales}))
SELECT
    event_id, line_no, l.product_id, l.event_ts, later.total_sum,
    earlier.product_restaurant_id AS old_restaurant_id,
    earlier.product_restaurant_from AS old_restaurant_from,
    later.product_restaurant_id AS new_restaurant_id,
    later.product_restaurant_from AS new_restaurant_from,
    CASE
        WHEN old_restaurant_id IS NULL THEN 'linked'
        WHEN new_restaurant_id IS NULL THEN 'unlinked'
        ELSE 'relinked'
    END AS outcome
FROM payment_lines l
JOIN earlier USING (event_id, line_no)
JOIN fact_product_sales later USING (event_id, line_no)
WHERE old_restaurant_id IS DISTINCT FROM new_restaurant_id
    OR old_restaurant_from IS DISTINCT FROM new_restaurant_from
