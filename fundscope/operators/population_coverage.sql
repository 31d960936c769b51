-- Share of municipalities and residents reached by at least one current project, per region.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
reached AS (SELECT DISTINCT municipality_code FROM cur WHERE municipality_code IS NOT NULL),
pl AS (SELECT p.*, r.municipality_code IS NOT NULL AS is_reached
       FROM population p LEFT JOIN reached r ON r.municipality_code = p.municipality_code),
g AS (SELECT region, count(*) AS n_municipalities, count(*) FILTER (WHERE is_reached) AS n_reached,
        sum(population) AS residents, coalesce(sum(population) FILTER (WHERE is_reached), 0) AS residents_reached
      FROM pl GROUP BY region),
ar AS (SELECT lower(trim(region)) AS rk, min(macro_area) AS macro_area FROM areas GROUP BY 1)
SELECT g.region, ar.macro_area, g.n_municipalities, g.n_reached,
  CAST(g.n_reached AS DOUBLE) / NULLIF(CAST(g.n_municipalities AS DOUBLE), 0) AS share_municipalities,
  CAST(g.residents AS BIGINT) AS residents, CAST(g.residents_reached AS BIGINT) AS residents_reached,
  CAST(g.residents_reached AS DOUBLE) / NULLIF(CAST(g.residents AS DOUBLE), 0) AS share_residents
FROM g LEFT JOIN ar ON ar.rk = lower(trim(g.region))
