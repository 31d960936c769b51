-- Mean and deviation of each phase's duration by pandemic period.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
durs AS (
  SELECT * FROM (
  SELECT CASE WHEN start_date < DATE '2020-01-01' THEN 'PRE' WHEN start_date <= DATE '2021-12-31' THEN 'DURING' WHEN start_date IS NOT NULL THEN 'POST' END AS period, 'design' AS phase, CASE WHEN design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start <= design_actual_end THEN design_actual_end - design_actual_start END AS duration_days FROM cur
  UNION ALL SELECT CASE WHEN start_date < DATE '2020-01-01' THEN 'PRE' WHEN start_date <= DATE '2021-12-31' THEN 'DURING' WHEN start_date IS NOT NULL THEN 'POST' END AS period, 'execution' AS phase, CASE WHEN execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start <= execution_actual_end THEN execution_actual_end - execution_actual_start END AS duration_days FROM cur
  UNION ALL SELECT CASE WHEN start_date < DATE '2020-01-01' THEN 'PRE' WHEN start_date <= DATE '2021-12-31' THEN 'DURING' WHEN start_date IS NOT NULL THEN 'POST' END AS period, 'testing' AS phase, CASE WHEN testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start <= testing_actual_end THEN testing_actual_end - testing_actual_start END AS duration_days FROM cur) u WHERE duration_days IS NOT NULL
)
SELECT period, phase, count(*) AS n, avg(duration_days) AS mean_days, stddev_samp(duration_days) AS stddev_days FROM durs GROUP BY period, phase
