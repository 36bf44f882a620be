-- uses: payment_lines
SELECT
    event_id, order_id, event_ts,
    min(event_id) OVER (PARTITION BY order_id, lines) AS first_event_id,
    len(lines) AS line_count, total_sum
FROM (
    SELECT
        event_id, order_id, event_ts, sum(product_cost) AS total_sum,
        list_sort(list(struct_pack(
            product_id, quantity, price, product_cost, bonus_payment, bonus_grant
        ))) AS lines
    FROM payment_lines
    WHERE order_id IS NOT NULL
    GROUP BY event_id, order_id, event_ts
)
QUALIFY event_id > first_event_id
