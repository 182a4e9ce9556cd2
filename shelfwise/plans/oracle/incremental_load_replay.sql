WITH runs AS (
    SELECT DISTINCT as_of FROM etl_audit WHERE job_name = 'load_sales_daily' AND status = 'Success'
), bounds AS (
    SELECT as_of AS run_as_of, lag(as_of) OVER (ORDER BY as_of) AS previous_as_of FROM runs
), known AS (
    SELECT * FROM staging_sales
    WHERE product_id IN (SELECT product_id FROM staging_products) AND load_date <= (SELECT MAX(as_of) FROM runs)
), first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
            ORDER BY load_date, price NULLS FIRST, quantity NULLS FIRST, product_id NULLS FIRST,
                     sale_date NULLS FIRST, store_id NULLS FIRST, customer_id NULLS FIRST) AS rn
        FROM known
    ) WHERE rn = 1
)
SELECT f.transaction_id, f.product_id, f.store_id, CAST(f.sale_date AS DATE) AS sale_date,
       CAST(f.price * f.quantity AS DECIMAL(10,2)) AS total_amount, f.quantity, b.run_as_of AS loaded_as_of
FROM first f JOIN bounds b
  ON f.load_date <= b.run_as_of AND (b.previous_as_of IS NULL OR f.load_date > b.previous_as_of)
