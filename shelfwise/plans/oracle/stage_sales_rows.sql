SELECT transaction_id, product_id, sale_date, quantity, price, store_id, customer_id,
       COALESCE(load_date, TIMESTAMP '2025-07-01 06:00:00') AS load_date
FROM staging_sales
