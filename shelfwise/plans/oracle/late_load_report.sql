SELECT CAST(load_date AS DATE) AS load_day,
       CAST(COUNT(*) AS BIGINT) AS staged_rows,
       CAST(COUNT(*) FILTER (WHERE load_date > sale_date + INTERVAL 1 HOUR) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE load_date > sale_date + INTERVAL 1 DAY) AS BIGINT) AS very_late_rows,
       CAST(COUNT(*) FILTER (WHERE load_date < sale_date) AS BIGINT) AS early_rows,
       MIN(CAST(sale_date AS DATE)) AS oldest_sale_date
FROM staging_sales
GROUP BY 1
