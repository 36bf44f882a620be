-- uses: usable_marks
SELECT
    layer, workflow_key,
    CASE WHEN workflow_key <> 'outbox' THEN coalesce(max(mark_ts), '1980-01-01') END AS mark_ts,
    CASE WHEN workflow_key = 'outbox' THEN coalesce(arg_max(mark_id, id), 0) END AS mark_id,
    count(id) AS entries
FROM (
    SELECT 'staging' AS layer, unnest(['restaurants', 'users', 'orders', 'outbox']) AS workflow_key
    UNION ALL
    SELECT 'core', unnest(
        ['users', 'restaurants', 'products', 'timestamps', 'orders', 'fct_product_sales']
    )
)
LEFT JOIN usable_marks USING (layer, workflow_key)
GROUP BY layer, workflow_key
