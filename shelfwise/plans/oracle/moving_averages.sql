WITH daily AS (
    SELECT product_id, CAST(sale_date AS DATE) AS date,
           CAST(SUM(CAST(price * quantity AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS daily_sales
    FROM staging_sales
    WHERE product_id IN (SELECT product_id FROM staging_products)
    GROUP BY 1, 2
), w AS (
    SELECT *,
           CAST(SUM(daily_sales * 100) OVER w7 AS HUGEINT) AS s7, COUNT(daily_sales) OVER w7 AS c7,
           CAST(SUM(daily_sales * 100) OVER w30 AS HUGEINT) AS s30, COUNT(daily_sales) OVER w30 AS c30
    FROM daily
    WINDOW w7 AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT product_id, date,
       CASE WHEN c7 = 0 THEN NULL ELSE CAST(sign(s7) * ((2 * abs(s7) + c7) // (2 * c7)) / 100.0 AS DECIMAL(20,2)) END AS moving_avg_7_day,
       CASE WHEN c30 = 0 THEN NULL ELSE CAST(sign(s30) * ((2 * abs(s30) + c30) // (2 * c30)) / 100.0 AS DECIMAL(20,2)) END AS moving_avg_30_day
FROM w
