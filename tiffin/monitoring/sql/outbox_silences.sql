-- uses: outbox_events
SELECT
    lag(event_ts) OVER by_time AS silent_from, event_ts AS silent_to,
    epoch_us(event_ts) - epoch_us(silent_from) AS silent_micros,
    lag(greatest_id) OVER by_time AS last_id, least_id AS next_id
FROM (
    SELECT event_ts, min(id) AS least_id, max(id) AS greatest_id
    FROM outbox_events
    WHERE event_ts > TIMESTAMP '1980-01-01'
    GROUP BY ALL
)
WINDOW by_time AS (ORDER BY event_ts)
QUALIFY silent_micros > 15 * 60 * 1000000
