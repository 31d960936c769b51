-- Completed projects that paid out less than 0.7 of their net funding.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT project_id, net_public_funding, payments, CAST(payments AS DOUBLE) / NULLIF(CAST(net_public_funding AS DOUBLE), 0) AS payment_ratio
FROM cur
WHERE design_actual_end IS NOT NULL AND execution_actual_end IS NOT NULL AND testing_actual_end IS NOT NULL
  AND payments IS NOT NULL AND net_public_funding IS NOT NULL AND payments < 0.7 * net_public_funding
