-- Funding per sector and start year, change on the previous year and least-squares slope.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
g AS (SELECT sector, CAST(year(start_date) AS INTEGER) AS year, count(*) AS n_projects,
        CAST(coalesce(sum(public_funding), 0) AS DECIMAL(28,2)) AS funding
      FROM cur WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT sector, year, n_projects, funding,
  CAST(CASE WHEN lag(year) OVER w = year - 1 THEN funding - lag(funding) OVER w END AS DECIMAL(29,2)) AS yoy_change,
  CASE WHEN count(*) OVER s > 1 THEN regr_slope(CAST(funding AS DOUBLE), CAST(year AS DOUBLE)) OVER s END AS slope
FROM g
WINDOW w AS (PARTITION BY sector ORDER BY year), s AS (PARTITION BY sector)
