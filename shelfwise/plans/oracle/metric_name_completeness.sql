WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(product_name) AS BIGINT) AS valid
    FROM staging_products
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Completeness' AS metric_category,
       'Product Name Completeness' AS metric_name,
       value AS metric_value,
       CAST(99.50 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 99.50 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
