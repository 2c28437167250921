-- All customers and those whose status is exactly 'active' or 'inactive'.
SELECT CAST(COUNT(*) AS BIGINT) AS total_customers,
       CAST(COUNT(CASE WHEN status = 'active' THEN 1 END) AS BIGINT) AS active_customers,
       CAST(COUNT(CASE WHEN status = 'inactive' THEN 1 END) AS BIGINT) AS inactive_customers
FROM customers
