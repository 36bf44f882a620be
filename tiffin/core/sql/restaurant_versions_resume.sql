-- uses: dim_restaurants, current_marks
SELECT
    restaurant_id, active_from, restaurant_name, active_to,
    if(active_from > mark_ts, 'inserted', 'closed') AS action
FROM dim_restaurants
JOIN current_marks ON layer = 'core' AND workflow_key = 'restaurants'
QUALIFY active_from > mark_ts
    OR lead(active_from) OVER (PARTITION BY restaurant_id ORDER BY active_from) > mark_ts
