-- uses: feed_rows
SELECT
    collection, update_ts::DATE AS change_date, sum(copies)::BIGINT AS row_count,
    count(*) AS changes, count(DISTINCT object_id) AS objects,
    count(*) FILTER (is_first) AS new_objects, count(*) FILTER (texts > 1) AS conflicts,
    max(slot_changes) AS peak_changes,
    count(DISTINCT slot) FILTER (slot_changes > 1000) AS slots_over_cap
FROM (
    SELECT
        *,
        update_ts = min(update_ts) OVER (PARTITION BY collection, object_id) AS is_first,
        count(*) OVER (PARTITION BY collection, slot) AS slot_changes
    FROM (
        SELECT
            collection, object_id, update_ts, time_bucket(INTERVAL 15 MINUTE, update_ts) AS slot,
            count(*) AS copies, count(DISTINCT object_value) AS texts
        FROM feed_rows
        WHERE update_ts > TIMESTAMP '1980-01-01'
        GROUP BY ALL
    )
)
GROUP BY ALL
