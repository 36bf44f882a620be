-- The order feed as far as the core load has read it.
-- uses: current_marks
FROM order_docs
WHERE update_ts <= (
    SELECT mark_ts FROM current_marks WHERE layer = 'core' AND workflow_key = 'orders'
)
