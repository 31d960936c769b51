-- Projects outside 1.5 interquartile ranges of their sector's gross funding.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
v AS (SELECT project_id, sector, public_funding AS value FROM cur WHERE public_funding IS NOT NULL),
q AS (SELECT sector, quantile_cont(CAST(value AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(value AS DOUBLE), 0.75) AS q3
      FROM v GROUP BY sector),
b AS (SELECT sector, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT v.project_id, v.sector, v.value, b.low, b.high
FROM v JOIN b ON v.sector IS NOT DISTINCT FROM b.sector
WHERE CAST(v.value AS DOUBLE) < b.low OR CAST(v.value AS DOUBLE) > b.high
