-- uses: feed_rows, document_versions
SELECT
    collection, object_id, update_ts, object_value,
    CASE
        WHEN update_ts IS NULL OR update_ts <= TIMESTAMP '1980-01-01' THEN 'no_change_time'
        WHEN object_value IS NULL THEN 'no_value'
        WHEN delivered.doc IS NULL THEN 'unreadable'
        WHEN delivered.doc < winner.doc THEN 'lost_tie'
    END AS reason,
    count(*) AS copies
FROM feed_rows delivered
LEFT JOIN document_versions winner USING (collection, object_id, update_ts)
WHERE reason IS NOT NULL
GROUP BY ALL
