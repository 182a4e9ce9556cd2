SELECT transaction_id, product_id, sale_date, abs(quantity) AS quantity, abs(price) AS price,
       store_id, customer_id, load_date
FROM staging_sales
