WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(k.product_id) AS BIGINT) AS valid
    FROM staging_sales s LEFT JOIN (SELECT DISTINCT product_id FROM staging_products) k ON k.product_id = s.product_id
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Validity' AS metric_category,
       'Valid ProductID References' AS metric_name,
       value AS metric_value,
       CAST(99.00 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 99.00 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
