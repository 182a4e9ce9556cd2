SELECT product_id,
       CAST(sale_date AS DATE) AS date,
       CAST(SUM(CAST(price * quantity AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS daily_sales
FROM staging_sales
WHERE product_id IN (SELECT product_id FROM staging_products)
GROUP BY 1, 2
