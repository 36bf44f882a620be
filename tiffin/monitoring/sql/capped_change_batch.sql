-- uses: waiting_changes
SELECT
    collection, object_id, update_ts, object_value,
    max(update_ts) FILTER (position <= 1000) OVER (PARTITION BY collection) AS next_mark
FROM waiting_changes
QUALIFY update_ts <= next_mark
