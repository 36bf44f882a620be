-- uses: order_system_staging, bonus_system_staging, staging_to_star, settlement_merge
SELECT
    'ordersystem_' || collection AS table_name, count(object_id) AS row_count,
    NULL::DECIMAL(38, 5) AS total_sum
FROM unnest(['restaurants', 'users', 'orders']) AS expected(collection)
LEFT JOIN order_system_staging USING (collection)
GROUP BY collection
UNION ALL
SELECT 'bonussystem_' || target, count(id), NULL
FROM unnest(['ranks', 'users', 'events']) AS expected(target)
LEFT JOIN bonus_system_staging USING (target)
GROUP BY target
UNION ALL SELECT 'dm_users', count(*), NULL FROM dim_users
UNION ALL SELECT 'dm_restaurants', count(*), NULL FROM dim_restaurants
UNION ALL SELECT 'dm_products', count(*), NULL FROM dim_products
UNION ALL SELECT 'dm_timestamps', count(*), NULL FROM dim_timestamps
UNION ALL SELECT 'dm_orders', count(*), NULL FROM dim_orders
UNION ALL SELECT 'fct_product_sales', count(*), sum(total_sum) FROM fact_product_sales
UNION ALL SELECT 'dm_settlement_report', count(*), sum(orders_total_sum) FROM settlement_merge
