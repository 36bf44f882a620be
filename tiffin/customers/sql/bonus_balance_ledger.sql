-- uses: payment_lines, order_versions
SELECT
    *,
    sum(granted - spent) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS balance,
    spent > 0 AND spent > balance - granted + spent AS overdrawn
FROM (
    SELECT
        event_id, user_id, event_ts,
        coalesce(sum(bonus_grant), 0) AS granted, coalesce(sum(bonus_payment), 0) AS spent
    FROM payment_lines JOIN order_versions ON order_key = order_id AND is_latest
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
