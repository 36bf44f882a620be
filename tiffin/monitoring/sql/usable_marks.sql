-- Log entries that hold a time or, for the outbox, a number.
SELECT *
FROM (
    SELECT
        layer, id, workflow_key,
        CASE WHEN workflow_key <> 'outbox' AND regexp_full_match(
            workflow_settings, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
        ) THEN try_cast(workflow_settings AS TIMESTAMP) END AS mark_ts,
        CASE WHEN workflow_key = 'outbox' AND regexp_full_match(workflow_settings, '\d+')
            THEN try_cast(workflow_settings AS BIGINT) END AS mark_id
    FROM (
        SELECT 'staging' AS layer, * FROM staging_marks UNION ALL SELECT 'core', * FROM core_marks
    )
)
WHERE mark_ts IS NOT NULL OR mark_id IS NOT NULL
