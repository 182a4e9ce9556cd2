WITH daily AS (
    SELECT product_id, CAST(sale_date AS DATE) AS date,
           CAST(SUM(CAST(price * quantity AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS daily_sales
    FROM staging_sales
    WHERE product_id IN (SELECT product_id FROM staging_products)
    GROUP BY 1, 2
), w AS (
    SELECT *, CAST(LAG(daily_sales) OVER (PARTITION BY product_id ORDER BY date) * 100 AS HUGEINT) AS prev,
           CAST(daily_sales * 100 AS HUGEINT) AS cur
    FROM daily
)
SELECT product_id, date,
       CASE WHEN prev IS NULL OR prev = 0 OR cur IS NULL THEN NULL
            ELSE CAST(sign(cur - prev) * sign(prev) * ((2 * abs(cur - prev) * 10000 + abs(prev)) // (2 * abs(prev))) / 10000.0 AS DECIMAL(10,4)) END AS sales_growth_rate
FROM w
