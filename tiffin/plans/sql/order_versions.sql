-- uses: document_versions
SELECT
    object_id AS order_key,
    update_ts,
    try_cast(regexp_extract(
        doc ->> '/date/$date',
        '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d(:?\d\d)?)?$', 1
    ) AS TIMESTAMP) AS order_ts,
    doc ->> '/restaurant/id/$oid' AS restaurant_id,
    doc ->> '/user/id/$oid' AS user_id,
    doc ->> '/final_status' AS order_status,
    update_ts = max(update_ts) OVER (PARTITION BY object_id) AS is_latest
FROM document_versions
WHERE collection = 'orders'
