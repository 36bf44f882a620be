-- uses: order_system_staging
SELECT object_id, object_value, update_ts FROM order_system_staging WHERE collection = 'orders'
