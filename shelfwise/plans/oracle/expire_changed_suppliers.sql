WITH RECURSIVE reduced AS (
    SELECT * FROM (
        SELECT supplier_id, CAST(load_date AS DATE) AS d, supplier_name, contact_person, phone, email,
               row_number() OVER (PARTITION BY supplier_id, CAST(load_date AS DATE) ORDER BY load_date DESC, supplier_name DESC NULLS LAST, contact_person DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM staging_suppliers WHERE supplier_id IS NOT NULL AND load_date < TIMESTAMP '2025-04-01 00:00:00'
    ) WHERE rn = 1
),
feeds AS (
    SELECT supplier_id, d, supplier_name, contact_person, phone, email, row_number() OVER (PARTITION BY supplier_id ORDER BY d) AS k FROM reduced
),
walk(supplier_id, k, version, effective_date, supplier_name, contact_person, phone, email) AS (
    SELECT supplier_id, k, 1, d, supplier_name, contact_person, phone, email FROM feeds WHERE k = 1
    UNION ALL
    SELECT f.supplier_id, f.k,
           CASE WHEN COALESCE(w.supplier_name <> f.supplier_name, false) OR COALESCE(w.contact_person <> f.contact_person, false) OR COALESCE(w.phone <> f.phone, false) OR COALESCE(w.email <> f.email, false) THEN w.version + 1 ELSE w.version END,
           CASE WHEN COALESCE(w.supplier_name <> f.supplier_name, false) OR COALESCE(w.contact_person <> f.contact_person, false) OR COALESCE(w.phone <> f.phone, false) OR COALESCE(w.email <> f.email, false) THEN f.d ELSE w.effective_date END,
           CASE WHEN COALESCE(w.supplier_name <> f.supplier_name, false) OR COALESCE(w.contact_person <> f.contact_person, false) OR COALESCE(w.phone <> f.phone, false) OR COALESCE(w.email <> f.email, false) THEN f.supplier_name ELSE w.supplier_name END,
               CASE WHEN COALESCE(w.supplier_name <> f.supplier_name, false) OR COALESCE(w.contact_person <> f.contact_person, false) OR COALESCE(w.phone <> f.phone, false) OR COALESCE(w.email <> f.email, false) THEN f.contact_person ELSE w.contact_person END,
               CASE WHEN COALESCE(w.supplier_name <> f.supplier_name, false) OR COALESCE(w.contact_person <> f.contact_person, false) OR COALESCE(w.phone <> f.phone, false) OR COALESCE(w.email <> f.email, false) THEN f.phone ELSE w.phone END,
               CASE WHEN COALESCE(w.supplier_name <> f.supplier_name, false) OR COALESCE(w.contact_person <> f.contact_person, false) OR COALESCE(w.phone <> f.phone, false) OR COALESCE(w.email <> f.email, false) THEN f.email ELSE w.email END
    FROM walk w JOIN feeds f ON f.supplier_id = w.supplier_id AND f.k = w.k + 1
),
versions AS (
    SELECT supplier_id, CAST(version AS INTEGER) AS version, supplier_name, contact_person, phone, email, effective_date,
           lead(effective_date) OVER (PARTITION BY supplier_id ORDER BY version) AS expiration_date
    FROM (SELECT DISTINCT supplier_id, version, effective_date, supplier_name, contact_person, phone, email FROM walk)
),
run_feed AS (
    SELECT supplier_id, supplier_name, contact_person, phone, email FROM (
        SELECT supplier_id, supplier_name, contact_person, phone, email,
               row_number() OVER (PARTITION BY supplier_id ORDER BY load_date DESC, supplier_name DESC NULLS LAST, contact_person DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM staging_suppliers WHERE supplier_id IS NOT NULL AND CAST(load_date AS DATE) = DATE '2025-04-01'
    ) WHERE rn = 1
)
SELECT v.supplier_id, v.version, v.supplier_name, v.contact_person, v.phone, v.email, v.effective_date,
       DATE '2025-04-01' AS expiration_date, false AS is_current
FROM versions v JOIN run_feed f ON f.supplier_id = v.supplier_id
WHERE v.expiration_date IS NULL AND (COALESCE(v.supplier_name <> f.supplier_name, false) OR COALESCE(v.contact_person <> f.contact_person, false) OR COALESCE(v.phone <> f.phone, false) OR COALESCE(v.email <> f.email, false))
