-- The report over the rows that the last logged staging run saw.
-- uses: staged_restaurant_docs, staged_order_docs, staged_outbox
WITH
    restaurant_docs AS (FROM staged_restaurant_docs),
    order_docs AS (FROM staged_order_docs),
    bonus_outbox AS (FROM staged_outbox)
FROM ({settlement_report})
