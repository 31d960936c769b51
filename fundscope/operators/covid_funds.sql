-- Money paid out and saved by pandemic period.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT CASE WHEN start_date < DATE '2020-01-01' THEN 'PRE' WHEN start_date <= DATE '2021-12-31' THEN 'DURING' WHEN start_date IS NOT NULL THEN 'POST' END AS period, count(*) AS n_projects,
  CAST(coalesce(sum(public_funding), 0) AS DECIMAL(28,2)) AS funding,
  CAST(coalesce(sum(payments), 0) AS DECIMAL(28,2)) AS payments,
  CAST(coalesce(sum(public_savings), 0) AS DECIMAL(28,2)) AS savings,
  CAST(sum(payments) FILTER (WHERE payments IS NOT NULL AND net_public_funding IS NOT NULL) AS DOUBLE) / NULLIF(CAST(sum(net_public_funding) FILTER (WHERE net_public_funding IS NOT NULL AND payments IS NOT NULL) AS DOUBLE), 0) AS payment_ratio,
  CAST(sum(public_savings) FILTER (WHERE public_savings IS NOT NULL AND public_funding IS NOT NULL) AS DOUBLE) / NULLIF(CAST(sum(public_funding) FILTER (WHERE public_funding IS NOT NULL AND public_savings IS NOT NULL) AS DOUBLE), 0) AS savings_ratio
FROM cur GROUP BY 1
