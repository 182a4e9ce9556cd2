WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, store_id
                                     ORDER BY inventory_date DESC, inventory_id DESC) AS rn
        FROM staging_inventory
        WHERE product_id IN (SELECT product_id FROM staging_products)
    ) WHERE rn = 1
)
SELECT l.product_id, l.store_id, l.inventory_date AS count_time, l.quantity AS quantity_on_hand,
       c.reorder_level, CAST(c.reorder_level - l.quantity AS INTEGER) AS shortfall
FROM latest l JOIN product_catalog c ON c.product_id = l.product_id
WHERE c.reorder_level IS NOT NULL AND l.quantity < c.reorder_level
