SELECT DISTINCT * FROM (
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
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
       'Product Completeness' AS metric_name,
       value AS metric_value,
       CAST(NULL AS DECIMAL(10,4)) AS threshold_value,
       'N/A' AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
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
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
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
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(quantity) AS BIGINT) AS valid
    FROM staging_sales
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Completeness' AS metric_category,
       'Sales Quantity Completeness' AS metric_name,
       value AS metric_value,
       CAST(99.90 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 99.90 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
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
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(*) FILTER (WHERE quantity > 0) AS BIGINT) AS valid
    FROM staging_sales
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Validity' AS metric_category,
       'Positive Sales Quantities' AS metric_name,
       value AS metric_value,
       CAST(99.80 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 99.80 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(DISTINCT product_code) AS BIGINT) AS valid
    FROM product_catalog
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Uniqueness' AS metric_category,
       'Unique Product Codes' AS metric_name,
       value AS metric_value,
       CAST(100.00 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 100.00 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH c AS (
    SELECT CAST(COUNT(email) AS BIGINT) AS tested, CAST(COUNT(DISTINCT email) AS BIGINT) AS valid
    FROM dim_customer
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(tested - valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Uniqueness' AS metric_category,
       'Duplicate Customer Records' AS metric_name,
       value AS metric_value,
       CAST(0.50 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 0.50 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(*) FILTER (WHERE s.price = c.list_price) AS BIGINT) AS valid
    FROM staging_sales s LEFT JOIN product_catalog c ON c.product_id = s.product_id
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Consistency' AS metric_category,
       'Price Consistency' AS metric_name,
       value AS metric_value,
       CAST(99.00 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 99.00 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(*) FILTER (WHERE CAST(sale_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-06-30') AS BIGINT) AS valid
    FROM staging_sales
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Consistency' AS metric_category,
       'Date Range Consistency' AS metric_name,
       value AS metric_value,
       CAST(100.00 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 100.00 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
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
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested, CAST(COUNT(*) FILTER (WHERE load_date <= sale_date + INTERVAL 1 HOUR) AS BIGINT) AS valid
    FROM staging_sales
), v AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date,
       'Timeliness' AS metric_category,
       'Data Freshness' AS metric_name,
       value AS metric_value,
       CAST(99.50 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 99.50 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested,
       tested - valid AS invalid_records
FROM v
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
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
)
UNION ALL
SELECT metric_date, metric_category, metric_name, metric_value, threshold_value, status,
       'warehouse' AS source_system, records_tested, invalid_records
FROM (
WITH RECURSIVE clean AS (
    SELECT product_id, product_name,
           CASE WHEN lower(c1) LIKE '%phone' THEN 'SmartPhone'
                WHEN lower(c1) LIKE '%lap' THEN 'Laptop'
                WHEN lower(c1) LIKE '%furn' THEN 'Furniture'
                ELSE c1 END AS category,
           supplier_id, load_date
    FROM (
        SELECT *,
               CASE WHEN lower(rtrim(category)) IN ('electronics', 'electronic') THEN 'Electronics'
                    WHEN lower(rtrim(category)) IN ('furniture', 'furn', 'office furniture') THEN 'Furniture'
                    WHEN lower(rtrim(category)) IN ('kitchen', 'kitchenware') THEN 'Kitchen'
                    ELSE category END AS c1
        FROM staging_products
    )
),
reduced AS (
    SELECT * FROM (
        SELECT product_id, CAST(load_date AS DATE) AS d, product_name, category, supplier_id,
               row_number() OVER (PARTITION BY product_id, CAST(load_date AS DATE) ORDER BY load_date DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, supplier_id DESC NULLS LAST) AS rn
        FROM clean WHERE product_id IS NOT NULL
    ) WHERE rn = 1
),
feeds AS (
    SELECT product_id, d, product_name, category, supplier_id, row_number() OVER (PARTITION BY product_id ORDER BY d) AS k FROM reduced
),
walk(product_id, k, version, effective_date, product_name, category, supplier_id) AS (
    SELECT product_id, k, 1, d, product_name, category, supplier_id FROM feeds WHERE k = 1
    UNION ALL
    SELECT f.product_id, f.k,
           CASE WHEN COALESCE(w.product_name <> f.product_name, false) OR COALESCE(w.category <> f.category, false) OR COALESCE(w.supplier_id <> f.supplier_id, false) THEN w.version + 1 ELSE w.version END,
           CASE WHEN COALESCE(w.product_name <> f.product_name, false) OR COALESCE(w.category <> f.category, false) OR COALESCE(w.supplier_id <> f.supplier_id, false) THEN f.d ELSE w.effective_date END,
           CASE WHEN COALESCE(w.product_name <> f.product_name, false) OR COALESCE(w.category <> f.category, false) OR COALESCE(w.supplier_id <> f.supplier_id, false) THEN f.product_name ELSE w.product_name END,
               CASE WHEN COALESCE(w.product_name <> f.product_name, false) OR COALESCE(w.category <> f.category, false) OR COALESCE(w.supplier_id <> f.supplier_id, false) THEN f.category ELSE w.category END,
               CASE WHEN COALESCE(w.product_name <> f.product_name, false) OR COALESCE(w.category <> f.category, false) OR COALESCE(w.supplier_id <> f.supplier_id, false) THEN f.supplier_id ELSE w.supplier_id END
    FROM walk w JOIN feeds f ON f.product_id = w.product_id AND f.k = w.k + 1
),
versions AS (
    SELECT product_id, CAST(version AS INTEGER) AS version, product_name, category, supplier_id, effective_date,
           lead(effective_date) OVER (PARTITION BY product_id ORDER BY version) AS expiration_date
    FROM (SELECT DISTINCT product_id, version, effective_date, product_name, category, supplier_id FROM walk)
),
c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS tested,
           CAST(COUNT(*) FILTER (WHERE v.category IN (SELECT category FROM category_master)) AS BIGINT) AS valid
    FROM versions v WHERE v.expiration_date IS NULL
),
m AS (
    SELECT tested, valid,
           CASE WHEN tested = 0 THEN NULL
                ELSE CAST(((CAST(valid AS HUGEINT) * 2000000 + tested) // (2 * tested)) / 10000.0 AS DECIMAL(10,4)) END AS value
    FROM c
)
SELECT TIMESTAMP '2025-07-01 06:00:00' AS metric_date, 'Accuracy' AS metric_category,
       'Product Category Accuracy' AS metric_name, value AS metric_value,
       CAST(95.00 AS DECIMAL(10,4)) AS threshold_value,
       CASE WHEN value >= 95.00 THEN 'Passed' ELSE 'Failed' END AS status,
       tested AS records_tested, tested - valid AS invalid_records
FROM m
)
)
