WITH last_run AS (
    SELECT MAX(as_of) AS l FROM etl_audit
    WHERE job_name = 'load_sales_daily' AND status = 'Success' AND as_of < TIMESTAMP '2025-06-15 05:00:00'
), known AS (
    SELECT * FROM staging_sales WHERE product_id IN (SELECT product_id FROM staging_products)
), before AS (
    SELECT DISTINCT transaction_id FROM known, last_run WHERE last_run.l IS NOT NULL AND load_date <= last_run.l
), window_rows AS (
    SELECT k.* FROM known k, last_run
    WHERE (last_run.l IS NULL OR k.load_date > last_run.l) AND k.load_date <= TIMESTAMP '2025-06-15 05:00:00'
      AND k.transaction_id NOT IN (SELECT transaction_id FROM before)
), first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY load_date, price NULLS FIRST, quantity NULLS FIRST) AS rn
        FROM window_rows
    ) WHERE rn = 1
)
SELECT transaction_id, product_id, store_id, CAST(sale_date AS DATE) AS sale_date,
       CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity
FROM first
