WITH latest AS (
    SELECT i.product_id, i.store_id, i.quantity - c.reorder_level AS gap
    FROM (SELECT * FROM staging_inventory WHERE product_id IN (SELECT product_id FROM staging_products)
          QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY inventory_date DESC, inventory_id DESC) = 1) i
    JOIN product_catalog c ON c.product_id = i.product_id
), units AS (
    SELECT product_id, store_id, gap > 0 AS spare,
           row_number() OVER (PARTITION BY product_id, gap > 0 ORDER BY abs(gap) DESC, store_id) AS place
    FROM (SELECT *, unnest(range(abs(gap))) AS unit FROM latest WHERE gap <> 0)
)
SELECT a.product_id, a.store_id AS from_store_id, b.store_id AS to_store_id, count(*) AS units
FROM units a JOIN units b ON a.product_id = b.product_id AND a.place = b.place AND a.spare AND NOT b.spare GROUP BY ALL
