-- The changes after each collection's mark, numbered from the oldest.
-- uses: feed_rows, extract_marks
SELECT
    collection, object_id, update_ts, max(object_value) AS object_value,
    row_number() OVER (PARTITION BY collection ORDER BY update_ts) AS position
FROM feed_rows JOIN extract_marks USING (collection)
WHERE update_ts > mark_ts
GROUP BY collection, object_id, update_ts
