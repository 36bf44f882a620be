-- uses: order_system_staging, extract_marks
SELECT
    collection, object_id, if(previous_ts IS NULL, 'inserted', 'updated') AS action,
    previous_ts, update_ts, object_value
FROM order_system_staging
JOIN extract_marks USING (collection)
LEFT JOIN (
    SELECT collection, object_id, max(update_ts) AS previous_ts
    FROM feed_rows JOIN extract_marks USING (collection)
    WHERE update_ts > TIMESTAMP '1980-01-01' AND update_ts <= mark_ts
    GROUP BY ALL
) USING (collection, object_id)
WHERE update_ts > mark_ts
