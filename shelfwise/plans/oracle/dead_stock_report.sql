WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, store_id
                                     ORDER BY inventory_date DESC, inventory_id DESC) AS rn
        FROM staging_inventory
        WHERE product_id IN (SELECT product_id FROM staging_products)
    ) WHERE rn = 1
), last_sale AS (
    SELECT product_id, store_id, MAX(CAST(sale_date AS DATE)) AS last_sale_date
    FROM staging_sales
    WHERE product_id IN (SELECT product_id FROM staging_products)
      AND CAST(sale_date AS DATE) <= DATE '2025-06-30'
    GROUP BY 1, 2
)
SELECT l.product_id, l.store_id, l.inventory_date AS count_time, l.quantity AS quantity_on_hand, s.last_sale_date
FROM latest l
LEFT JOIN last_sale s ON s.product_id = l.product_id AND s.store_id = l.store_id
WHERE l.quantity > 0 AND (s.last_sale_date IS NULL OR s.last_sale_date < DATE '2025-06-01')
