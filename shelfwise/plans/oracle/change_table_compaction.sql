WITH copies AS (
    SELECT transaction_id, CAST(load_date AS DATE) AS day, CAST(date_trunc('month', load_date) AS DATE) AS month,
           CASE WHEN product_id IN (SELECT product_id FROM staging_products WHERE product_id IS NOT NULL)
                THEN {'product_id': product_id, 'store_id': store_id, 'sale_date': CAST(sale_date AS DATE),
                      'total_amount': CAST(price * quantity AS DECIMAL(10,2)), 'quantity': quantity} END AS image
    FROM staging_sales s
    QUALIFY row_number() OVER (PARTITION BY transaction_id, CAST(load_date AS DATE)
        ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST, s.sale_date DESC NULLS LAST,
                 product_id DESC NULLS LAST, store_id DESC NULLS LAST) = 1
), steps AS (
    SELECT *, lag(image) OVER (PARTITION BY transaction_id ORDER BY day) AS previous FROM copies
), months AS (
    SELECT month, transaction_id, arg_min([previous], day)[1] AS old, arg_max([image], day)[1] AS new,
           count(*) FILTER (image IS DISTINCT FROM previous) AS batches
    FROM steps GROUP BY ALL
)
SELECT month, transaction_id, CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS operation,
       coalesce(new, old).product_id AS product_id, coalesce(new, old).store_id AS store_id, coalesce(new, old).sale_date AS sale_date,
       coalesce(new, old).total_amount AS total_amount, coalesce(new, old).quantity AS quantity, batches
FROM months WHERE old IS DISTINCT FROM new
