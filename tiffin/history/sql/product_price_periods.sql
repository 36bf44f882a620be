-- uses: numbered_menu_entries
SELECT
    restaurant_id, product_id, min(active_from) AS valid_from,
    arg_max(active_to, version_no) AS valid_to, product_price, count(*) AS version_count
FROM (
    SELECT *, version_no - row_number() OVER (
        PARTITION BY restaurant_id, product_id, product_price ORDER BY version_no
    ) AS run
    FROM numbered_menu_entries
)
GROUP BY restaurant_id, product_id, product_price, run
