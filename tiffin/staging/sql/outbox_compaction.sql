SELECT
    coalesce(strftime(event_ts, '%Y-%m-%d'), 'unknown') AS event_day,
    count(*) AS events, min(id) AS first_id, max(id) AS last_id,
    coalesce(sum(strlen(event_value)), 0)::BIGINT AS payload_bytes,
    sum(copies - 1)::BIGINT AS copies_removed
FROM (
    SELECT id, event_ts, event_value, count(*) AS copies FROM bonus_outbox WHERE id > 0 GROUP BY ALL
)
GROUP BY ALL
