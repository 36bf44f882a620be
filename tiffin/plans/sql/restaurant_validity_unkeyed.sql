-- uses: dim_restaurants
SELECT *, active_to <= active_from AS is_empty
FROM (
    SELECT
        restaurant_id, restaurant_name, active_from,
        coalesce(lead(active_from) OVER (ORDER BY restaurant_id), '2099-12-31') AS active_to
    FROM (
        FROM dim_restaurants
        QUALIFY active_from = max(active_from) OVER (PARTITION BY restaurant_id)
    )
)
