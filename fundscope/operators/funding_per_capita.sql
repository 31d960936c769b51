-- Funding per resident per municipality, province and region, places without projects included.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
bc AS (SELECT municipality_code, sum(public_funding) AS funding FROM cur WHERE municipality_code IS NOT NULL GROUP BY 1),
pl AS (SELECT p.municipality_code, p.region, p.province, p.population, bc.funding
       FROM population p LEFT JOIN bc ON bc.municipality_code = p.municipality_code),
lv AS (
  SELECT 'municipality' AS level, municipality_code AS territory, sum(funding) AS funding, sum(population) AS population FROM pl GROUP BY 2
  UNION ALL SELECT 'province', region || '/' || province, sum(funding), sum(population) FROM pl GROUP BY 2
  UNION ALL SELECT 'region', region, sum(funding), sum(population) FROM pl GROUP BY 2)
SELECT level, territory, CAST(coalesce(funding, 0) AS DECIMAL(28,2)) AS funding, CAST(population AS BIGINT) AS population,
  CAST(coalesce(funding, 0) AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) AS per_capita
FROM lv
