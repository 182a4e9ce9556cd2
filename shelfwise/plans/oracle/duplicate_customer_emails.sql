WITH n AS (
    SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id FROM dim_customer
    WHERE email IS NOT NULL AND lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> ''
)
SELECT email, CAST(COUNT(*) AS BIGINT) AS customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM n GROUP BY email HAVING COUNT(*) >= 2
