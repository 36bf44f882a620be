-- uses: document_versions
SELECT
    object_id AS restaurant_id,
    doc ->> '/name' AS restaurant_name,
    update_ts AS active_from,
    coalesce(
        lead(update_ts) OVER (PARTITION BY object_id ORDER BY update_ts), '2099-12-31'
    ) AS active_to
FROM document_versions
WHERE collection = 'restaurants'
