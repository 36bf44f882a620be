-- One readable text per document and change time.
-- uses: feed_rows
SELECT collection, object_id, update_ts, max(doc) AS doc
FROM feed_rows
WHERE doc IS NOT NULL AND update_ts > TIMESTAMP '1980-01-01'
GROUP BY ALL
