-- Map figures per municipality, province, region and in total.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT region, province, municipality, 0 AS level, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY region, province, municipality
UNION ALL SELECT region, province, NULL, 1, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY region, province
UNION ALL SELECT region, NULL, NULL, 2, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY region
UNION ALL SELECT NULL, NULL, NULL, 3, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur
