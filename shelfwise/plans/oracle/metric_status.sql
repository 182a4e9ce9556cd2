SELECT metric_id,
       CASE WHEN threshold_value IS NULL THEN 'N/A'
            WHEN metric_value >= threshold_value THEN 'Passed'
            ELSE 'Failed' END AS status
FROM quality_metrics
