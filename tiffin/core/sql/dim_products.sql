-- uses: dim_restaurants
SELECT
    r.restaurant_id,
    r.active_from AS restaurant_from,
    item ->> '/_id/$oid' AS product_id,
    item ->> '/name' AS product_name,
    CASE
        WHEN json_type(item, '/price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(item ->> '/price', '[+-]?\d+(\.\d+)?')
        THEN try_cast(item ->> '/price' AS DECIMAL(19, 5))
    END AS product_price,
    date_trunc('second', r.active_from + INTERVAL 500 MILLISECOND) AS active_from,
    r.active_to::DATE::TIMESTAMP AS active_to
FROM dim_restaurants r
JOIN document_versions v
    ON v.collection = 'restaurants'
    AND v.object_id = r.restaurant_id
    AND v.update_ts = r.active_from,
    unnest(json_extract(v.doc, '$.menu[*]')) WITH ORDINALITY AS items(item, item_no)
WHERE product_id IS NOT NULL
QUALIFY item_no = min(item_no) OVER (PARTITION BY r.restaurant_id, r.active_from, product_id)
