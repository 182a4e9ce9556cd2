SELECT c.product_id, c.list_price,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(s.price) AS BIGINT) AS priced_lines,
       CAST(COUNT(*) FILTER (WHERE s.price IS NOT NULL AND (c.list_price IS NULL OR s.price <> c.list_price)) AS BIGINT) AS off_list_lines,
       MIN(s.price) AS min_price,
       MAX(s.price) AS max_price
FROM staging_sales s JOIN product_catalog c ON c.product_id = s.product_id
GROUP BY c.product_id, c.list_price
