-- Macro-area and resident population of every current project.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
ar AS (SELECT lower(trim(region)) AS rk, min(macro_area) AS macro_area FROM areas GROUP BY 1)
SELECT cur.project_id, cur.region, cur.municipality_code, ar.macro_area, p.population
FROM cur LEFT JOIN ar ON lower(trim(cur.region)) = ar.rk
LEFT JOIN population p ON p.municipality_code = cur.municipality_code
