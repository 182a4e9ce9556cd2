WITH sales AS (
    SELECT * FROM staging_sales s
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
        sale_date DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), revenue AS (
    SELECT product_id, CAST(coalesce(sum(CAST(price * quantity AS DECIMAL(20,2))), 0) AS DECIMAL(20,2)) AS revenue
    FROM (SELECT DISTINCT product_id FROM staging_products) LEFT JOIN sales USING (product_id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(greatest(revenue, 0)) OVER w - greatest(revenue, 0) AS ahead, sum(greatest(revenue, 0)) OVER () AS total
    FROM revenue WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, revenue, revenue_rank,
       CASE WHEN revenue <= 0 THEN 'C' WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked
