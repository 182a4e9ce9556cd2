SELECT product_id, product_name,
       CASE WHEN CAST(load_date AS DATE) <> DATE '2025-06-01' THEN category
            WHEN lower(rtrim(category)) IN ('electronics', 'electronic') THEN 'Electronics'
            WHEN lower(rtrim(category)) IN ('furniture', 'furn', 'office furniture') THEN 'Furniture'
            WHEN lower(rtrim(category)) IN ('kitchen', 'kitchenware') THEN 'Kitchen'
            ELSE category END AS category,
       supplier_id, load_date
FROM staging_products
