-- uses: feed_rows
SELECT
    source, key AS member,
    if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', replace(lower(type), 'varchar', 'string'))
        AS kind,
    count(*) AS row_count, count(*) / any_value(objects) AS share,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, count(*) OVER (PARTITION BY source) AS objects
    FROM (
        SELECT collection AS source, object_value AS text, update_ts AS ts FROM feed_rows
        UNION ALL SELECT 'outbox', event_value, event_ts FROM bonus_outbox
    )
    WHERE try(json_type(text)) = 'OBJECT'
), json_each(text)
GROUP BY ALL
