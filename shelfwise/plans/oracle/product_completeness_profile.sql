SELECT CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS missing_product_names,
       CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS missing_categories,
       CAST(COUNT(*) AS BIGINT) AS total_records
FROM staging_products
