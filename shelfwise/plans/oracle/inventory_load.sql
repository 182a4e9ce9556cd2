SELECT i.inventory_id, i.product_id, i.store_id, CAST(i.inventory_date AS DATE) AS date,
       i.quantity AS quantity_on_hand, c.reorder_level
FROM staging_inventory i
LEFT JOIN product_catalog c ON c.product_id = i.product_id
WHERE i.load_date = DATE '2025-06-15'
  AND i.product_id IN (SELECT product_id FROM staging_products)
