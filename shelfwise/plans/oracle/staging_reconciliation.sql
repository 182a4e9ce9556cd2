SELECT CAST(s.load_date AS DATE) AS load_day,
       CAST(COUNT(*) AS BIGINT) AS staged_rows,
       CAST(COUNT(*) FILTER (WHERE k.product_id IS NOT NULL) AS BIGINT) AS accepted_rows,
       CAST(COUNT(*) FILTER (WHERE s.product_id IS NOT NULL AND k.product_id IS NULL) AS BIGINT) AS unknown_product_rows,
       CAST(COUNT(*) FILTER (WHERE s.product_id IS NULL) AS BIGINT) AS null_product_rows
FROM staging_sales s
LEFT JOIN (SELECT DISTINCT product_id FROM staging_products) k ON k.product_id = s.product_id
GROUP BY 1
