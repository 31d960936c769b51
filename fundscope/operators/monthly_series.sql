-- Activations and funding per month with empty months filled and a running total.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
m AS (SELECT date_trunc('month', start_date)::DATE AS month, count(*) AS n, coalesce(sum(public_funding), 0) AS f
      FROM cur WHERE start_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT cal.month, coalesce(m.n, 0) AS n_projects, CAST(coalesce(m.f, 0) AS DECIMAL(28,2)) AS funding,
  CAST(sum(coalesce(m.f, 0)) OVER (ORDER BY cal.month) AS DECIMAL(38,2)) AS cumulative_funding
FROM cal LEFT JOIN m ON m.month = cal.month
