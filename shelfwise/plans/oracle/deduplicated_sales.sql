SELECT transaction_id, product_id, sale_date, quantity, price, store_id, customer_id, load_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                 product_id DESC NULLS LAST, sale_date DESC NULLS LAST, store_id DESC NULLS LAST,
                 customer_id DESC NULLS LAST) AS rn
    FROM staging_sales WHERE transaction_id IS NOT NULL
) WHERE rn = 1
