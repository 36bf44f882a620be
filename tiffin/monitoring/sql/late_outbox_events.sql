-- uses: outbox_events
SELECT
    id AS event_id, event_ts, max(event_ts) OVER earlier AS running_mark,
    epoch_us(running_mark) - epoch_us(event_ts) AS late_micros
FROM outbox_events
WHERE event_type = 'bonus_transaction' AND event_ts > TIMESTAMP '1980-01-01'
WINDOW earlier AS (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_ts <= running_mark
