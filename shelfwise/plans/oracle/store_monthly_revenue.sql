WITH agg AS (
    SELECT store_id,
           CAST(year(sale_date) AS INTEGER) AS year,
           CAST(month(sale_date) AS INTEGER) AS month,
           CAST(SUM(CAST(price * quantity AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue,
           CAST(SUM(quantity) AS BIGINT) AS units
    FROM staging_sales
    WHERE product_id IN (SELECT product_id FROM staging_products)
    GROUP BY 1, 2, 3
)
SELECT a.store_id, a.year, a.month, d.store_name, d.location, a.revenue, a.units
FROM agg a LEFT JOIN dim_store d ON d.store_id = a.store_id
