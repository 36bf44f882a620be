-- uses: numbered_menu_entries
SELECT
    restaurant_id, changed_ts, product_id,
    CASE
        WHEN earlier.version_no IS NULL THEN 'added'
        WHEN later.version_no IS NULL THEN 'removed'
        WHEN earlier.product_price IS DISTINCT FROM later.product_price THEN 'repriced'
        WHEN earlier.product_name IS DISTINCT FROM later.product_name THEN 'renamed'
    END AS change,
    earlier.product_name AS old_name, later.product_name AS new_name,
    earlier.product_price AS old_price, later.product_price AS new_price
FROM (SELECT *, replaced_ts AS changed_ts FROM numbered_menu_entries) earlier
FULL JOIN (SELECT *, active_from AS changed_ts FROM numbered_menu_entries) later
    USING (restaurant_id, changed_ts, product_id)
WHERE change IS NOT NULL AND changed_ts IS NOT NULL
