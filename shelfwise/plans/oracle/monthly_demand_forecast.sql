WITH latest AS (
    SELECT product_id, quantity, sale_date, 'now' AS seen FROM staging_sales
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
        sale_date DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
    UNION ALL
    SELECT product_id, quantity, sale_date, 'past' FROM (SELECT * FROM staging_sales WHERE sale_date < DATE '2025-06-01')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
        sale_date DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
), known AS (
    SELECT *, datediff('month', sale_date, DATE '2025-06-01') AS ago FROM latest WHERE product_id IN (SELECT product_id FROM staging_products)
), first_sold AS (
    SELECT product_id, max(ago) AS age FROM known WHERE seen = 'past' GROUP BY product_id
), months AS (
    SELECT product_id, k, (SELECT coalesce(sum(quantity), 0) FROM known q WHERE q.product_id = f.product_id AND seen = 'past' AND ago = k) AS units
    FROM first_sold f, range(1, 7) r(k) WHERE k <= age
), expected AS (SELECT product_id, greatest(median(units), 0) AS forecast_units FROM months GROUP BY product_id)
SELECT product_id,
       CAST(coalesce(sum(quantity) FILTER (ago = 1), 0) AS BIGINT) AS last_month_units,
       CAST(coalesce(sum(quantity) FILTER (ago = 0), 0) AS BIGINT) AS actual_units,
       CAST(any_value(forecast_units) AS DOUBLE) AS forecast_units
FROM known JOIN expected USING (product_id) WHERE seen = 'now' GROUP BY product_id HAVING count(*) FILTER (ago > 0) > 0
