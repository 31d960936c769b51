-- Indicators for each value of the five classifiers.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT 'sector' AS classifier, sector AS value, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY sector
UNION ALL SELECT 'subsector' AS classifier, subsector AS value, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY subsector
UNION ALL SELECT 'category' AS classifier, category AS value, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY category
UNION ALL SELECT 'typology' AS classifier, typology AS value, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY typology
UNION ALL SELECT 'nature' AS classifier, nature AS value, count(*) AS n_projects, CAST(sum(public_funding) AS DECIMAL(28,2)) AS funding, CAST(sum(payments) AS DECIMAL(28,2)) AS payments, CAST(sum(public_savings) AS DECIMAL(28,2)) AS savings FROM cur GROUP BY nature
