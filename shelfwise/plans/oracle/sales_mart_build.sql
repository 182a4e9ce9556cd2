WITH sales AS (
    SELECT * FROM staging_sales s
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
        sale_date DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), dated AS (SELECT *, CAST(sale_date AS DATE) AS d FROM sales WHERE product_id IN (SELECT product_id FROM staging_products))
SELECT s.transaction_id, s.d AS sale_date, s.product_id, p.product_name, p.category, m.department, p.supplier_id, u.supplier_name,
       s.store_id, t.store_name, t.location, s.customer_id, c.email AS masked_email, s.quantity,
       CAST(s.price * s.quantity AS DECIMAL(20,2)) AS total_amount
FROM dated s
LEFT JOIN product_dimension_refresh p ON p.product_id = s.product_id AND p.effective_date <= s.d AND (p.expiration_date IS NULL OR s.d < p.expiration_date)
LEFT JOIN supplier_dimension_refresh u ON u.supplier_id = p.supplier_id AND u.effective_date <= s.d AND (u.expiration_date IS NULL OR s.d < u.expiration_date)
LEFT JOIN category_master m ON m.category = p.category
LEFT JOIN dim_store t ON t.store_id = s.store_id
LEFT JOIN masked_customer_emails c ON c.customer_id = s.customer_id
