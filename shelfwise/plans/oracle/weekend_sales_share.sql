WITH s AS (
    SELECT CAST(sale_date AS DATE) AS d, CAST(price * quantity AS DECIMAL(10,2)) AS amount
    FROM staging_sales
    WHERE product_id IN (SELECT product_id FROM staging_products) AND price IS NOT NULL AND quantity IS NOT NULL
), agg AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(COALESCE(SUM(amount) FILTER (WHERE dayofweek(d) IN (0, 6)), 0) AS DECIMAL(20,2)) AS weekend_revenue,
           CAST(COALESCE(SUM(amount) FILTER (WHERE dayofweek(d) NOT IN (0, 6)), 0) AS DECIMAL(20,2)) AS weekday_revenue
    FROM s GROUP BY 1, 2
), cents AS (
    SELECT *, CAST(weekend_revenue * 100 AS HUGEINT) AS w, CAST((weekend_revenue + weekday_revenue) * 100 AS HUGEINT) AS t
    FROM agg
)
SELECT year, month, weekend_revenue, weekday_revenue,
       CASE WHEN t = 0 THEN NULL
            ELSE CAST(sign(w) * sign(t) * ((2 * abs(w) * 10000 + abs(t)) // (2 * abs(t))) / 10000.0 AS DECIMAL(10,4)) END AS weekend_share
FROM cents
