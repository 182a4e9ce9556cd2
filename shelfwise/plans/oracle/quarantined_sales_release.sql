SELECT s.*, CAST(load_date AS DATE) AS quarantined_on, known_on AS released_on
FROM staging_sales s
LEFT JOIN (SELECT product_id, min(CAST(load_date AS DATE)) AS known_on FROM staging_products GROUP BY ALL) p ON p.product_id = s.product_id
WHERE known_on IS NULL OR known_on > CAST(load_date AS DATE)
