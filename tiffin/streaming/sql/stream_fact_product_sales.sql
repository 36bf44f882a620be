-- uses: fact_product_sales
FROM fact_product_sales
