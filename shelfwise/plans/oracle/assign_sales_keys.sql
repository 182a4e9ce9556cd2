WITH fact AS (
    SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
           CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
    FROM staging_sales WHERE product_id IN (SELECT product_id FROM staging_products)
)
SELECT CAST(1000 + row_number() OVER (
           ORDER BY sale_date NULLS FIRST, transaction_id NULLS FIRST, quantity NULLS FIRST,
                    total_amount NULLS FIRST, store_id NULLS FIRST, product_id NULLS FIRST) AS BIGINT) AS sales_key,
       transaction_id, product_id, store_id, sale_date, total_amount, quantity
FROM fact
