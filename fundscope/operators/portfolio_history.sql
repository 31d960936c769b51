-- Every extract's view of the portfolio: each project's last row up to then, per macro-area.
WITH ext AS (SELECT DISTINCT extracted_at AS known_at FROM projects),
known AS (
  SELECT known_at, CAST(known_at AS DATE) AS day, p.* FROM ext JOIN projects p ON p.extracted_at <= known_at
  QUALIFY row_number() OVER (PARTITION BY known_at, p.project_id ORDER BY p.extracted_at DESC) = 1
),
phases AS (
  SELECT known_at, day, project_id, unnest([design_planned_end, execution_planned_end, testing_planned_end]) AS planned,
    unnest([design_actual_start, execution_actual_start, testing_actual_start]) AS began,
    unnest([design_actual_end, execution_actual_end, testing_actual_end]) AS ended
  FROM known
),
dly AS (
  SELECT known_at, project_id, max(CASE WHEN began > ended THEN NULL WHEN ended IS NOT NULL THEN ended - planned
                                  WHEN planned < day THEN day - planned END) AS delay
  FROM phases GROUP BY ALL
),
ar AS (SELECT lower(trim(region)) AS rk, min(macro_area) AS macro_area FROM areas GROUP BY 1)
SELECT known_at AS extracted_at, macro_area, count(*) AS n_projects, sum(public_funding) AS funding, sum(payments) AS payments,
  sum(public_savings) AS savings, count(delay) AS n_assessed, count(*) FILTER (delay > 0) AS n_late,
  count(*) FILTER (delay > 0) / nullif(count(delay), 0)::DOUBLE AS late_rate, avg(delay) FILTER (delay > 0) AS intensity
FROM known JOIN dly USING (known_at, project_id) LEFT JOIN ar ON lower(trim(region)) = rk
GROUP BY ALL
