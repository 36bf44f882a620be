-- uses: current_marks, feed_rows
SELECT
    layer, workflow_key,
    count(object_id) AS waiting_rows, count(DISTINCT object_id) AS waiting_keys,
    coalesce(max(update_ts), mark_ts) AS next_mark_ts, NULL::BIGINT AS next_mark_id
FROM current_marks
LEFT JOIN feed_rows ON update_ts > mark_ts AND collection = CASE workflow_key
    WHEN 'products' THEN 'restaurants' WHEN 'timestamps' THEN 'orders' ELSE workflow_key
END
WHERE workflow_key NOT IN ('outbox', 'fct_product_sales')
GROUP BY layer, workflow_key, mark_ts
UNION ALL
SELECT layer, workflow_key, count(id), count(DISTINCT id), NULL, coalesce(max(id), mark_id)
FROM current_marks
LEFT JOIN bonus_outbox ON id > mark_id
WHERE workflow_key = 'outbox'
GROUP BY layer, workflow_key, mark_id
UNION ALL
SELECT layer, workflow_key, count(id), count(DISTINCT id), coalesce(max(event_ts), mark_ts), NULL
FROM current_marks
LEFT JOIN bonus_outbox ON event_ts > mark_ts AND event_type = 'bonus_transaction'
WHERE workflow_key = 'fct_product_sales'
GROUP BY layer, workflow_key, mark_ts
