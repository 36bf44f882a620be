-- uses: payment_lines
SELECT product_id, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM payment_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY estimated_lines >= 0.001 * total_lines
