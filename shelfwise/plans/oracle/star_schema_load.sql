WITH first_seen AS (
    SELECT product_id, min(load_date) AS first_load FROM staging_products GROUP BY ALL
), sales AS (
    SELECT transaction_id, min(date_trunc('month', greatest(load_date, first_load))) AS entered,
           max({'l': load_date, 'p': coalesce(price, -1e8), 'q': coalesce(quantity, -2147483648), 'd': sale_date,
                'i': product_id, 's': coalesce(store_id, -1), 'price': price, 'quantity': quantity, 'store_id': store_id}) AS sale
    FROM staging_sales JOIN first_seen USING (product_id) GROUP BY ALL
), products AS (
    SELECT *, row_number() OVER (ORDER BY effective_date, product_id) AS product_key FROM product_dimension_refresh
), suppliers AS (
    SELECT *, row_number() OVER (ORDER BY effective_date, supplier_id) AS supplier_key FROM supplier_dimension_refresh
), keyed AS (
    SELECT row_number() OVER (ORDER BY entered, transaction_id) AS sales_key, transaction_id, sale, CAST(sale.d AS DATE) AS day FROM sales
)
SELECT sales_key, transaction_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, product_key, supplier_key, sale.store_id AS store_id,
       sale.quantity AS quantity, CAST(sale.price * sale.quantity AS DECIMAL(20,2)) AS total_amount
FROM keyed k
LEFT JOIN products p ON p.product_id = k.sale.i AND p.effective_date <= day AND (p.expiration_date IS NULL OR day < p.expiration_date)
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id AND s.effective_date <= day AND (s.expiration_date IS NULL OR day < s.expiration_date)
