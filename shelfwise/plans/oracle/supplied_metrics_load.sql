SELECT DISTINCT metric_date, metric_category, metric_name, metric_value, threshold_value,
       CASE WHEN threshold_value IS NULL THEN 'N/A' WHEN metric_value >= threshold_value THEN 'Passed' ELSE 'Failed' END AS status,
       source_system, table_name, column_name, check_description, records_tested, invalid_records
FROM quality_metrics
WHERE metric_value IS NOT NULL AND length(metric_category) <= 50 AND length(source_system) <= 50 AND length(metric_name) <= 100
  AND coalesce(length(table_name), 0) <= 128 AND coalesce(length(column_name), 0) <= 128 AND coalesce(length(check_description), 0) <= 255
