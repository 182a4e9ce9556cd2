WITH runs AS (
    SELECT audit_id, as_of, status, row_number() OVER (ORDER BY start_time, audit_id) AS place
    FROM etl_audit WHERE job_name = 'load_sales_daily'
), sales AS (
    SELECT transaction_id, min(load_date) AS staged
    FROM staging_sales WHERE product_id IN (SELECT product_id FROM staging_products) GROUP BY ALL
), moments AS (
    SELECT staged, count(*) AS n FROM sales GROUP BY ALL
), shown AS (
    SELECT staged, n, (SELECT min(place) FROM runs WHERE status = 'Success' AND as_of >= staged) AS place FROM moments
)
SELECT audit_id, as_of, status,
       CAST(coalesce((SELECT sum(n) FROM shown s WHERE s.staged <= r.as_of AND (s.place IS NULL OR s.place >= r.place)), 0) AS BIGINT) AS written_rows,
       CAST(coalesce((SELECT sum(n) FROM shown s WHERE s.place <= r.place), 0) AS BIGINT) AS visible_rows
FROM runs r
