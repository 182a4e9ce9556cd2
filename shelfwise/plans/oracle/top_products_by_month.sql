WITH per_product AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year,
           CAST(month(sale_date) AS INTEGER) AS month,
           product_id,
           CAST(SUM(CAST(price * quantity AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
    FROM staging_sales
    WHERE product_id IN (SELECT product_id FROM staging_products)
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank
    FROM per_product WHERE revenue IS NOT NULL
)
SELECT year, month, rank, product_id, revenue FROM ranked WHERE rank <= 10
