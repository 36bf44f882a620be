-- uses: sales_asof_exact
SELECT
    restaurant_id, l.product_id, count(*) AS compared_lines,
    count(*) FILTER (price > product_price) AS lines_above,
    count(*) FILTER (price < product_price) AS lines_below,
    coalesce(sum(round(quantity * (price - product_price), 2)), 0) AS net_difference
FROM payment_lines l JOIN sales_asof_exact USING (event_id, line_no)
WHERE price IS NOT NULL AND product_price IS NOT NULL
GROUP BY ALL
HAVING lines_above + lines_below > 0
