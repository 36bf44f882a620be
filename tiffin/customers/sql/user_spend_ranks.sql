-- uses: settled_lines, bonus_ranks_mirror
SELECT s.*, r.id AS rank_id, r.name AS rank_name, r.bonus_percent
FROM (
    SELECT
        user_id, count(DISTINCT order_key) AS order_count, max(order_ts) AS last_order_ts,
        coalesce(sum(product_cost), 0) AS total_spent
    FROM dim_users LEFT JOIN settled_lines USING (user_id)
    GROUP BY ALL
) s
LEFT JOIN bonus_ranks_mirror r ON r.min_payment_threshold <= s.total_spent
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY r.min_payment_threshold DESC, r.id) = 1
