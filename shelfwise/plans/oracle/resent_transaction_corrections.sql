WITH versions AS (
    SELECT transaction_id, COUNT(*) AS n
    FROM (SELECT DISTINCT transaction_id, product_id, sale_date, quantity, price, store_id, customer_id FROM staging_sales)
    GROUP BY transaction_id
), latest AS (
    SELECT transaction_id, quantity, price FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
        FROM staging_sales
    ) WHERE rn = 1
), copies AS (
    SELECT transaction_id, COUNT(*) AS copies, MIN(load_date) AS first_load, MAX(load_date) AS last_load
    FROM staging_sales GROUP BY transaction_id
)
SELECT c.transaction_id, CAST(c.copies AS BIGINT) AS copies, CAST(v.n AS BIGINT) AS versions,
       c.first_load, c.last_load, l.quantity AS latest_quantity, l.price AS latest_price
FROM copies c
JOIN versions v ON v.transaction_id IS NOT DISTINCT FROM c.transaction_id
JOIN latest l ON l.transaction_id IS NOT DISTINCT FROM c.transaction_id
WHERE v.n > 1
