-- uses: outbox_events, extract_marks
SELECT
    id, event_ts, event_type, event_value,
    if(
        id <= (SELECT max(mark_id) FROM usable_marks WHERE layer = 'staging'),
        'already_staged', 'appended'
    ) AS action,
    max(id) OVER () AS new_mark
FROM outbox_events
WHERE id > (SELECT mark_id FROM extract_marks WHERE collection = 'outbox')
