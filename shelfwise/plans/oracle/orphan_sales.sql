SELECT *
FROM staging_sales
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM staging_products)
