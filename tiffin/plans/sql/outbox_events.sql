-- Each event once; `doc` is the payload if it is one JSON object.
SELECT DISTINCT
    id, event_ts, event_type, event_value,
    CASE WHEN try(json_type(event_value)) = 'OBJECT' THEN event_value END AS doc
FROM bonus_outbox
WHERE id > 0
