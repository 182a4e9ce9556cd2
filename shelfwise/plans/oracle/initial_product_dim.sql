SELECT DISTINCT product_id, product_name, category, supplier_id
FROM staging_products
