SELECT product_id, product_name,
       CASE WHEN lower(category) LIKE '%phone' THEN 'SmartPhone'
            WHEN lower(category) LIKE '%lap' THEN 'Laptop'
            WHEN lower(category) LIKE '%furn' THEN 'Furniture'
            ELSE category END AS category,
       supplier_id, load_date
FROM staging_products
