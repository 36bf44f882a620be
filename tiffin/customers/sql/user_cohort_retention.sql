-- uses: order_versions
SELECT
    cohort_week, ((order_ts::DATE - cohort_week) // 7)::INTEGER AS weeks_since,
    count(*) AS order_count, count(DISTINCT user_id) AS active_users, cohort_users,
    active_users / cohort_users AS retention
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT
            user_id, order_ts,
            date_trunc('week', min(order_ts) OVER (PARTITION BY user_id))::DATE AS cohort_week
        FROM order_versions
        WHERE is_latest AND order_status = 'CLOSED' AND user_id IS NOT NULL AND order_ts IS NOT NULL
    )
)
GROUP BY cohort_week, weeks_since, cohort_users
