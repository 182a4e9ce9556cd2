WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, store_id
                                     ORDER BY inventory_date DESC, inventory_id DESC) AS rn
        FROM staging_inventory
        WHERE product_id IN (SELECT product_id FROM staging_products)
    ) WHERE rn = 1
), stock AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS stock_on_hand FROM latest GROUP BY product_id
), units AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM staging_sales
    WHERE CAST(sale_date AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
    GROUP BY product_id
)
SELECT s.product_id, s.stock_on_hand, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_last_30_days,
       CASE WHEN COALESCE(u.units, 0) <= 0 THEN NULL
            ELSE CAST(sign(s.stock_on_hand) * ((2 * abs(CAST(s.stock_on_hand AS HUGEINT)) * 30 * 100 + u.units) // (2 * u.units)) / 100.0 AS DECIMAL(20,2)) END AS days_of_cover
FROM stock s LEFT JOIN units u ON u.product_id = s.product_id
