-- The rows of all three change feeds; `doc` is the value if it is one JSON object.
SELECT *, CASE WHEN try(json_type(object_value)) = 'OBJECT' THEN object_value END AS doc
FROM (
    SELECT 'restaurants' AS collection, object_id, object_value, update_ts FROM restaurant_docs
    UNION ALL SELECT 'users', object_id, object_value, update_ts FROM user_docs
    UNION ALL SELECT 'orders', object_id, object_value, update_ts FROM order_docs
)
