WITH copies AS (
    SELECT transaction_id, CAST(date_trunc('month', load_date) AS DATE) AS month, product_id, store_id,
           CAST(sale_date AS DATE) AS sale_date, CAST(price * quantity AS DECIMAL(10,2)) AS total_amount, quantity,
           product_id IS NOT NULL AND product_id IN (SELECT product_id FROM staging_products WHERE product_id IS NOT NULL) AS known
    FROM staging_sales s
    QUALIFY row_number() OVER (PARTITION BY transaction_id, date_trunc('month', load_date)
        ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST, s.sale_date DESC NULLS LAST,
                 product_id DESC NULLS LAST, store_id DESC NULLS LAST) = 1
), steps AS (
    SELECT *, lag(known) OVER w AS was_known,
           row(product_id, store_id, sale_date, total_amount, quantity) IS DISTINCT FROM
               lag(row(product_id, store_id, sale_date, total_amount, quantity)) OVER w AS differs,
           row_number() OVER (PARTITION BY transaction_id ORDER BY month DESC) AS back
    FROM copies WINDOW w AS (PARTITION BY transaction_id ORDER BY month)
)
SELECT transaction_id, max(product_id) FILTER (back = 1) AS product_id, max(store_id) FILTER (back = 1) AS store_id,
       max(sale_date) FILTER (back = 1) AS sale_date, max(total_amount) FILTER (back = 1) AS total_amount,
       max(quantity) FILTER (back = 1) AS quantity,
       max(month) FILTER (known AND NOT coalesce(was_known, false)) AS inserted_month,
       max(month) FILTER (known AND (NOT coalesce(was_known, false) OR differs)) AS changed_month
FROM steps GROUP BY transaction_id HAVING bool_or(known AND back = 1)
