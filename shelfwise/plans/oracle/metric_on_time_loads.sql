WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS valid
    FROM (SELECT CAST(as_of AS DATE) AS d, bool_or(COALESCE(status = 'Success' AND end_time <= CAST(CAST(as_of AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR, false)) AS ok FROM etl_audit WHERE job_name = 'load_sales_daily' GROUP BY 1) days
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Timeliness' AS metric_category,
       'On-Time Daily Loads' AS metric_name,
       value AS metric_value,
       CAST(98.00 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 98.00 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
