WITH copies AS (SELECT * FROM staging_sales WHERE load_date <= TIMESTAMP '2025-06-15 05:00:00'),
touched AS (
    SELECT DISTINCT CAST(sale_date AS DATE) AS date FROM copies
    WHERE transaction_id IN (SELECT transaction_id FROM copies WHERE load_date > TIMESTAMP '2025-06-14 05:00:00')
), sales AS (
    SELECT * FROM copies s
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
        sale_date DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
)
SELECT CAST(sale_date AS DATE) AS date, product_id, CAST(sum(CAST(price * quantity AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales WHERE CAST(sale_date AS DATE) IN (SELECT date FROM touched) AND product_id IN (SELECT product_id FROM staging_products) GROUP BY ALL
