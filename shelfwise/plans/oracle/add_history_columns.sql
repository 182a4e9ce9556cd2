SELECT DISTINCT product_id, product_name, category, supplier_id,
       CAST(1 AS INTEGER) AS version, DATE '2024-01-01' AS effective_date, CAST(NULL AS DATE) AS expiration_date,
       true AS is_current, CAST(NULL AS INTEGER) AS reorder_level
FROM staging_products
WHERE CAST(load_date AS DATE) = DATE '2024-01-01'
