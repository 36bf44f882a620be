-- uses: capped_change_batch
SELECT
    collection, object_id, object_value, update_ts,
    strftime(next_mark, '%Y-%m-%d %H:%M:%S.%f') AS mark
FROM capped_change_batch
QUALIFY update_ts = max(update_ts) OVER (PARTITION BY collection, object_id)
