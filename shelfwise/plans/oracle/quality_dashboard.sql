SELECT metric_date, metric_category, metric_name, metric_value, threshold_value,
       CASE WHEN threshold_value IS NULL THEN 'N/A'
            WHEN metric_value >= threshold_value THEN 'Passed' ELSE 'Failed' END AS status,
       source_system, table_name, column_name, check_description, records_tested, invalid_records,
       CASE WHEN records_tested IS NULL OR records_tested = 0 OR invalid_records IS NULL THEN NULL
            ELSE CAST(sign(invalid_records) * ((2 * abs(CAST(invalid_records AS HUGEINT)) * 10000 + records_tested) // (2 * records_tested)) / 100.0 AS DECIMAL(5,2)) END AS error_percentage
FROM quality_metrics
WHERE metric_date >= TIMESTAMP '2025-06-24 06:00:00'
ORDER BY metric_category,
         CASE WHEN threshold_value IS NOT NULL AND NOT (metric_value >= threshold_value) OR (threshold_value IS NOT NULL AND metric_value IS NULL) THEN 0 ELSE 1 END,
         metric_date DESC
