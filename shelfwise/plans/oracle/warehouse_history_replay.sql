WITH known AS (SELECT product_id, min(CAST(load_date AS DATE)) AS known_on FROM staging_products GROUP BY product_id),
nights AS (
    SELECT CAST(load_date AS DATE) AS run_date FROM staging_sales UNION SELECT CAST(load_date AS DATE) FROM staging_products
    UNION SELECT CAST(load_date AS DATE) FROM staging_suppliers UNION SELECT load_date FROM staging_inventory WHERE load_date IS NOT NULL
), sales AS (
    SELECT transaction_id, CAST(load_date AS DATE) AS night,
           CASE WHEN known_on > CAST(load_date AS DATE) THEN known_on WHEN known_on IS NOT NULL THEN CAST(load_date AS DATE) END AS entered
    FROM staging_sales LEFT JOIN known USING (product_id)
), first_entered AS (SELECT transaction_id, min(entered) AS entered FROM sales WHERE entered IS NOT NULL GROUP BY transaction_id),
counts AS (SELECT CASE WHEN known_on > load_date THEN known_on ELSE load_date END AS entered FROM staging_inventory JOIN known USING (product_id) WHERE load_date IS NOT NULL),
added AS (
    SELECT run_date,
        (SELECT count(*) FROM sales WHERE night = run_date) AS staged_sales,
        (SELECT count(*) FROM first_entered WHERE entered = run_date) AS new_sales,
        (SELECT count(*) FROM sales WHERE entered = run_date) AS released,
        (SELECT count(*) FROM counts WHERE entered = run_date) AS new_stock_counts,
        (SELECT count(*) FROM product_dimension_refresh WHERE effective_date = run_date) AS new_product_versions,
        (SELECT count(*) FROM supplier_dimension_refresh WHERE effective_date = run_date) AS new_supplier_versions
    FROM nights
)
SELECT run_date, staged_sales, new_sales, CAST(sum(new_sales) OVER (ORDER BY run_date) AS BIGINT) AS fact_sales,
       CAST(sum(staged_sales - released) OVER (ORDER BY run_date) AS BIGINT) AS held_sales,
       new_stock_counts, new_product_versions, new_supplier_versions
FROM added
