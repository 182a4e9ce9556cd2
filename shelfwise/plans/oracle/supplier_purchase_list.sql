SELECT p.supplier_id, u.supplier_name, u.contact_person, u.phone, u.email, b.product_id, c.product_code, p.product_name, b.stores_short, b.units_short
FROM (SELECT product_id, count(*) AS stores_short, CAST(sum(shortfall) AS BIGINT) AS units_short FROM stock_below_reorder GROUP BY ALL) b
LEFT JOIN product_catalog c ON c.product_id = b.product_id
LEFT JOIN product_dimension_refresh p ON p.product_id = b.product_id AND p.is_current
LEFT JOIN supplier_dimension_refresh u ON u.supplier_id = p.supplier_id AND u.is_current
