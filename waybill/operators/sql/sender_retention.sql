-- Accounts by the month in which they first shipped, and how many of them ship in later months.
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM shipments WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), c AS (
  SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id
), sizes AS (
  SELECT cohort, COUNT(*) AS accounts FROM c GROUP BY cohort
), months AS (
  SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m
), a AS (
  SELECT c.cohort, m.month, COUNT(*) AS active FROM m JOIN c USING (customer_id) GROUP BY 1, 2
)
SELECT s.cohort, months.month, s.accounts, COALESCE(a.active, 0) AS active,
       COALESCE(a.active, 0) / CAST(s.accounts AS DOUBLE) AS share
FROM sizes s JOIN months ON months.month >= s.cohort
LEFT JOIN a ON a.cohort = s.cohort AND a.month = months.month
