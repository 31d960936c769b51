-- Three sectors with most savings in each region and their share of the region's savings.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
g AS (SELECT region, sector, sum(public_savings) AS savings FROM cur GROUP BY 1, 2),
t AS (SELECT *, sum(savings) OVER (PARTITION BY region) AS total FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY savings DESC, sector ASC NULLS LAST) AS rank
      FROM t WHERE savings > 0)
SELECT region, sector, CAST(savings AS DECIMAL(28,2)) AS savings, CAST(savings AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS share, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 3
