WITH d AS (
    SELECT CAST(sale_date AS DATE) AS date FROM staging_sales WHERE sale_date IS NOT NULL
    UNION
    SELECT CAST(inventory_date AS DATE) FROM staging_inventory WHERE inventory_date IS NOT NULL
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key,
       date,
       CAST(day(date) AS INTEGER) AS day,
       CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       dayname(date) AS day_name,
       monthname(date) AS month_name,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM d
