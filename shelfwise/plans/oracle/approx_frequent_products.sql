WITH lines AS (
    SELECT product_id FROM staging_sales WHERE product_id IN (SELECT product_id FROM staging_products)
), counts AS (
    SELECT product_id, COUNT(*) AS n FROM lines GROUP BY product_id
), total AS (
    SELECT SUM(n) AS total FROM counts
)
SELECT product_id, CAST(n AS DOUBLE) AS approx_lines, CAST(n AS DOUBLE) / total AS share
FROM counts, total
WHERE n >= 0.01 * total
