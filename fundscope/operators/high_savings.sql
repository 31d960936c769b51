-- Projects whose savings reach 0.2 of their gross funding.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT project_id, public_funding, public_savings, CAST(public_savings AS DOUBLE) / NULLIF(CAST(public_funding AS DOUBLE), 0) AS savings_ratio
FROM cur WHERE public_funding > 0 AND public_savings IS NOT NULL AND public_savings >= 0.2 * public_funding
