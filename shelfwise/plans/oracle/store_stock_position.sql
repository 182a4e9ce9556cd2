WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, store_id
                                     ORDER BY inventory_date DESC, inventory_id DESC) AS rn
        FROM staging_inventory
        WHERE product_id IN (SELECT product_id FROM staging_products)
    ) WHERE rn = 1
)
SELECT l.store_id,
       CAST(COUNT(*) AS BIGINT) AS products_counted,
       CAST(SUM(l.quantity) AS BIGINT) AS units_on_hand,
       CAST(COUNT(*) FILTER (WHERE l.quantity < c.reorder_level) AS BIGINT) AS products_below_reorder,
       MAX(l.inventory_date) AS latest_count_time
FROM latest l LEFT JOIN product_catalog c ON c.product_id = l.product_id
GROUP BY l.store_id
