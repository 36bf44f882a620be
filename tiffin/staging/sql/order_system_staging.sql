-- uses: feed_rows
SELECT
    collection, object_id, object_value, update_ts,
    strftime(max(update_ts) OVER (PARTITION BY collection), '%Y-%m-%d %H:%M:%S.%f') AS mark
FROM feed_rows
WHERE update_ts > TIMESTAMP '1980-01-01'
QUALIFY row_number() OVER (
    PARTITION BY collection, object_id ORDER BY update_ts DESC, object_value DESC NULLS LAST
) = 1
