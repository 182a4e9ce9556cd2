SELECT product_id, CAST(COUNT(*) AS BIGINT) AS row_count
FROM staging_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM staging_products)
GROUP BY product_id
