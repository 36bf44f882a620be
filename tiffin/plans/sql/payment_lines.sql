-- uses: outbox_events
SELECT
    event_id, line_no, event_ts, order_id, product_id,
    amounts[1] AS quantity, amounts[2] AS price, amounts[3] AS product_cost,
    amounts[4] AS bonus_payment, amounts[5] AS bonus_grant
FROM (
    SELECT
        id AS event_id, line_no::INTEGER AS line_no, event_ts,
        doc ->> '/order_id' AS order_id,
        item ->> '/product_id' AS product_id,
        list_transform(
            ['/quantity', '/price', '/product_cost', '/bonus_payment', '/bonus_grant'],
            lambda path: CASE
                WHEN json_type(item, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR regexp_full_match(item ->> path, '[+-]?\d+(\.\d+)?')
                THEN try_cast(item ->> path AS DECIMAL(19, 5))
            END
        ) AS amounts
    FROM outbox_events,
        unnest(json_extract(doc, '$.product_payments[*]')) WITH ORDINALITY AS items(item, line_no)
    WHERE event_type = 'bonus_transaction' AND event_ts > TIMESTAMP '1980-01-01'
)
