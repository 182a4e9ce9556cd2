WITH sales AS (
    SELECT * FROM staging_sales s
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
        sale_date DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), counts AS (
    SELECT *, lag(inventory_date) OVER w AS previous_count_time, lag(quantity) OVER w AS previous_quantity
    FROM (SELECT * FROM staging_inventory WHERE product_id IN (SELECT product_id FROM staging_products)
          QUALIFY row_number() OVER (PARTITION BY product_id, store_id, inventory_date ORDER BY inventory_id DESC) = 1)
    WINDOW w AS (PARTITION BY product_id, store_id ORDER BY inventory_date)
), sold AS (
    SELECT c.inventory_id, sum(s.quantity) AS units FROM counts c JOIN sales s ON s.product_id = c.product_id AND s.store_id = c.store_id
        AND s.sale_date > c.previous_count_time AND s.sale_date <= c.inventory_date GROUP BY ALL
)
SELECT inventory_id, product_id, store_id, previous_count_time, inventory_date AS count_time, previous_quantity, quantity,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold, CAST(previous_quantity - coalesce(units, 0) AS BIGINT) AS expected_quantity,
       CAST(quantity - previous_quantity + coalesce(units, 0) AS BIGINT) AS variance
FROM counts LEFT JOIN sold USING (inventory_id) WHERE previous_count_time IS NOT NULL
