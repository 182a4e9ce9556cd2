WITH measured AS (
    SELECT metric_name, metric_date, bool_or(threshold_value IS NOT NULL AND coalesce(
        CASE WHEN metric_name = 'customer_email_repeats' THEN metric_value > threshold_value ELSE metric_value < threshold_value END, true)) AS failed
    FROM quality_metrics GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY metric_name, failed ORDER BY metric_date) AS stretch, lead(metric_date) OVER w AS next
    FROM measured WINDOW w AS (PARTITION BY metric_name ORDER BY metric_date)
)
SELECT metric_name, min(metric_date) AS first_failed, max(metric_date) AS last_failed, count(*) AS failed_measurements,
       CASE WHEN count(next) = count(*) THEN max(next) END AS recovered_at
FROM numbered WHERE failed GROUP BY metric_name, stretch
