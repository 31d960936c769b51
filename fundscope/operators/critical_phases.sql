-- Phases ranked by mean duration and by deviation, largest first.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
durs AS (
  SELECT * FROM (
  SELECT 'design' AS phase, CASE WHEN design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start <= design_actual_end THEN design_actual_end - design_actual_start END AS duration_days FROM cur
  UNION ALL SELECT 'execution' AS phase, CASE WHEN execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start <= execution_actual_end THEN execution_actual_end - execution_actual_start END AS duration_days FROM cur
  UNION ALL SELECT 'testing' AS phase, CASE WHEN testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start <= testing_actual_end THEN testing_actual_end - testing_actual_start END AS duration_days FROM cur) u WHERE duration_days IS NOT NULL
),
st AS (SELECT phase, count(*) AS n, avg(duration_days) AS mean_days, stddev_samp(duration_days) AS stddev_days FROM durs GROUP BY phase)
SELECT phase, n, mean_days, stddev_days,
  CAST(rank() OVER (ORDER BY mean_days DESC NULLS LAST) AS INTEGER) AS duration_rank,
  CAST(rank() OVER (ORDER BY stddev_days DESC NULLS LAST) AS INTEGER) AS instability_rank
FROM st
