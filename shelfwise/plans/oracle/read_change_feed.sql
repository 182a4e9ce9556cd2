SELECT CAST(2 AS BIGINT) AS batch_id, op AS operation, transaction_id, product_id, store_id, sale_date, total_amount, quantity FROM (
    SELECT 'insert' AS op, a.transaction_id, a.product_id, a.store_id, a.sale_date, a.total_amount, a.quantity
    FROM (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-08-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) a LEFT JOIN (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-07-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) b ON b.transaction_id = a.transaction_id
    WHERE b.transaction_id IS NULL
    UNION ALL
    SELECT 'delete', b.transaction_id, b.product_id, b.store_id, b.sale_date, b.total_amount, b.quantity
    FROM (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-07-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) b LEFT JOIN (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-08-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) a ON a.transaction_id = b.transaction_id
    WHERE a.transaction_id IS NULL
    UNION ALL
    SELECT 'update_before', b.transaction_id, b.product_id, b.store_id, b.sale_date, b.total_amount, b.quantity
    FROM (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-07-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) b JOIN (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-08-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) a ON a.transaction_id = b.transaction_id
    WHERE b.product_id IS DISTINCT FROM a.product_id OR b.store_id IS DISTINCT FROM a.store_id OR b.sale_date IS DISTINCT FROM a.sale_date OR b.total_amount IS DISTINCT FROM a.total_amount OR b.quantity IS DISTINCT FROM a.quantity
    UNION ALL
    SELECT 'update_after', a.transaction_id, a.product_id, a.store_id, a.sale_date, a.total_amount, a.quantity
    FROM (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-07-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) b JOIN (
        SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
               CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
        FROM (
            SELECT *, row_number() OVER (PARTITION BY transaction_id
                ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                         product_id DESC NULLS LAST, store_id DESC NULLS LAST, sale_date DESC NULLS LAST) AS rn
            FROM staging_sales WHERE load_date < TIMESTAMP '2025-08-01 00:00:00'
        ) WHERE rn = 1 AND product_id IN (SELECT product_id FROM staging_products)
    ) a ON a.transaction_id = b.transaction_id
    WHERE b.product_id IS DISTINCT FROM a.product_id OR b.store_id IS DISTINCT FROM a.store_id OR b.sale_date IS DISTINCT FROM a.sale_date OR b.total_amount IS DISTINCT FROM a.total_amount OR b.quantity IS DISTINCT FROM a.quantity
)
