SELECT CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(SUM(CAST(price * quantity AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold
FROM staging_sales
WHERE product_id IN (SELECT product_id FROM staging_products)
GROUP BY 1, 2
