SELECT product_id,
       MIN(CAST(sale_date AS DATE)) AS first_affected_date,
       CAST(COUNT(*) AS BIGINT) AS new_rows,
       MIN(CAST(sale_date AS DATE)) < DATE '2025-06-14' AS late
FROM staging_sales
WHERE load_date > TIMESTAMP '2025-06-14 05:00:00' AND load_date <= TIMESTAMP '2025-06-15 05:00:00'
  AND product_id IN (SELECT product_id FROM staging_products)
GROUP BY product_id
