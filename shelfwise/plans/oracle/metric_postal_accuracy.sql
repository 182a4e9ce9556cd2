WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(p.postal_code) AS BIGINT) AS valid
    FROM dim_customer d LEFT JOIN (SELECT DISTINCT postal_code FROM postal_codes) p ON p.postal_code = d.postal_code
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Accuracy' AS metric_category,
       'Customer Address Accuracy' AS metric_name,
       value AS metric_value,
       CAST(90.00 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 90.00 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
