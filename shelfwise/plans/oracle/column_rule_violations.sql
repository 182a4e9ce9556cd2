SELECT * FROM (
    SELECT 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_violations,
           CAST(0 AS BIGINT) AS length_violations, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM staging_products
    UNION ALL
    SELECT 'product_name', CAST(0 AS BIGINT), CAST(COUNT(*) FILTER (WHERE length(product_name) > 100) AS BIGINT),
           CAST(COUNT(*) AS BIGINT) FROM staging_products
    UNION ALL
    SELECT 'category', CAST(0 AS BIGINT), CAST(COUNT(*) FILTER (WHERE length(category) > 50) AS BIGINT),
           CAST(COUNT(*) AS BIGINT) FROM staging_products
    UNION ALL
    SELECT 'supplier_id', CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM staging_products
    UNION ALL
    SELECT 'load_date', CAST(COUNT(*) FILTER (WHERE load_date IS NULL) AS BIGINT), CAST(0 AS BIGINT),
           CAST(COUNT(*) AS BIGINT) FROM staging_products
)
