-- uses: payment_lines
WITH judged AS (
    SELECT id AS event_id, 0 AS line_no, CASE
        WHEN event_ts IS NULL OR event_ts <= TIMESTAMP '1980-01-01' THEN 'no_time'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN len(json_extract(doc, '$.product_payments[*]')) = 0 THEN 'no_lines'
        WHEN (doc ->> '/order_id') IS NULL THEN 'no_order_id'
    END AS reason
    FROM outbox_events
    WHERE event_type = 'bonus_transaction'
)
FROM (
    FROM judged
    UNION ALL
    SELECT event_id, line_no, CASE
        WHEN product_id IS NULL THEN 'no_product_id'
        WHEN quantity + price + product_cost + bonus_payment + bonus_grant IS NULL THEN 'bad_amount'
        WHEN least(quantity, price, product_cost, bonus_payment, bonus_grant) < 0
            THEN 'negative_amount'
        WHEN abs(product_cost - quantity * price) > 0.01 THEN 'cost_mismatch'
    END
    FROM payment_lines
    WHERE event_id IN (SELECT event_id FROM judged WHERE reason IS NULL)
)
WHERE reason IS NOT NULL
