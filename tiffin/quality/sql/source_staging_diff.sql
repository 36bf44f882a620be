-- uses: document_versions
SELECT
    coalesce(c.id, v.object_id) AS restaurant_id,
    CASE
        WHEN v.object_id IS NULL THEN 'not_loaded'
        WHEN c.id IS NULL THEN 'deleted_at_source'
        WHEN c.update_ts IS DISTINCT FROM v.update_ts THEN 'time_differs'
        WHEN c.name IS DISTINCT FROM (v.doc ->> '/name')
            OR coalesce(len(c.menu), 0) <> len(json_extract(v.doc, '$.menu[*]'))
        THEN 'silent_change'
    END AS finding,
    c.update_ts AS source_ts, v.update_ts AS loaded_ts,
    c.name AS source_name, v.doc ->> '/name' AS loaded_name
FROM restaurant_collection c
FULL JOIN (
    FROM document_versions
    WHERE collection = 'restaurants'
    QUALIFY update_ts = max(update_ts) OVER (PARTITION BY object_id)
) v ON v.object_id = c.id
WHERE finding IS NOT NULL
