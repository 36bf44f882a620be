-- uses: fact_product_sales, current_marks
SELECT f.*, max(event_ts) OVER () AS new_mark
FROM fact_product_sales f
JOIN payment_lines USING (event_id, line_no)
WHERE event_ts > (SELECT mark_ts FROM current_marks WHERE workflow_key = 'fct_product_sales')
