-- Unspent funds, payment share and savings share of every current project.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT project_id, CAST(net_public_funding - payments AS DECIMAL(19,2)) AS unspent,
  CAST(payments AS DOUBLE) / NULLIF(CAST(net_public_funding AS DOUBLE), 0) AS payment_ratio, CAST(public_savings AS DOUBLE) / NULLIF(CAST(public_funding AS DOUBLE), 0) AS savings_ratio
FROM cur
