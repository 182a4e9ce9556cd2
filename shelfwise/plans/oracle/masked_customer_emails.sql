SELECT customer_id, customer_name,
       CASE WHEN email IS NULL THEN NULL ELSE substring(email, 1, 1) || 'XXX@XXXX.com' END AS email
FROM dim_customer
