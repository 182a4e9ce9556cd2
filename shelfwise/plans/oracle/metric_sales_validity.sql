WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(*) FILTER (WHERE quantity > 0 AND price > 0) AS BIGINT) AS valid
    FROM staging_sales
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Validity' AS metric_category,
       'Sales Validity' AS metric_name,
       value AS metric_value,
       CAST(NULL AS DECIMAL(10,4)) AS threshold_value,
       'N/A' AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
