WITH months AS (
    SELECT product_id, date_trunc('month', sale_date) AS m FROM staging_sales UNION SELECT product_id, date_trunc('month', inventory_date) FROM staging_inventory
), stock AS (
    SELECT m.product_id, m.m, i.store_id, arg_max(i.quantity, (i.inventory_date, i.inventory_id)) AS quantity
    FROM months m JOIN staging_inventory i ON i.product_id = m.product_id AND i.inventory_date < m.m + INTERVAL 1 MONTH GROUP BY ALL
), mean AS (SELECT product_id, m, sum(quantity)::HUGEINT AS q, count(*)::HUGEINT AS n FROM stock GROUP BY ALL),
sold AS (SELECT product_id, date_trunc('month', sale_date) AS m, sum(quantity)::BIGINT AS u FROM staging_sales GROUP BY ALL)
SELECT m.product_id, CAST(year(m.m) AS INTEGER) AS year, CAST(month(m.m) AS INTEGER) AS month, coalesce(u, 0) AS units_sold,
       CAST(sign(q) * ((200 * abs(q) + n) // (2 * n)) / 100.0 AS DECIMAL(20,2)) AS average_stock,
       CASE WHEN q > 0 THEN CAST(sign(coalesce(u, 0)) * ((20000 * abs(coalesce(u, 0)) * n + q) // (2 * q)) / 10000.0 AS DECIMAL(20,4)) END AS turnover
FROM months m LEFT JOIN mean USING (product_id, m) LEFT JOIN sold USING (product_id, m) WHERE m.product_id IN (SELECT product_id FROM staging_products)
