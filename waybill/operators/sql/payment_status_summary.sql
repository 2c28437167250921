-- Shipment counts and stored cost totals per payment status and method.
SELECT payment_status, payment_method, CAST(COUNT(*) AS BIGINT) AS shipments,
       CAST(SUM(estimated_cost) AS DECIMAL(20,2)) AS estimated_total,
       CAST(SUM(actual_cost) AS DECIMAL(20,2)) AS actual_total
FROM shipments GROUP BY 1, 2
