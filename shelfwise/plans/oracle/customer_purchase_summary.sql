WITH dedup AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                     product_id DESC NULLS LAST, sale_date DESC NULLS LAST, store_id DESC NULLS LAST,
                     customer_id DESC NULLS LAST) AS rn
        FROM staging_sales WHERE transaction_id IS NOT NULL
    ) WHERE rn = 1
), sales AS (
    SELECT * FROM dedup WHERE product_id IN (SELECT product_id FROM staging_products) AND customer_id IS NOT NULL
), agg AS (
    SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS transactions, CAST(SUM(quantity) AS BIGINT) AS units,
           CAST(SUM(CAST(price * quantity AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue,
           MIN(CAST(sale_date AS DATE)) AS first_purchase, MAX(CAST(sale_date AS DATE)) AS last_purchase
    FROM sales GROUP BY customer_id
)
SELECT a.*, CASE WHEN c.email IS NULL THEN NULL ELSE substring(c.email, 1, 1) || 'XXX@XXXX.com' END AS masked_email
FROM agg a LEFT JOIN dim_customer c ON c.customer_id = a.customer_id
