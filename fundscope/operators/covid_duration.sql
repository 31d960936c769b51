-- Overall duration of projects by pandemic period.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
t AS (SELECT CASE WHEN start_date < DATE '2020-01-01' THEN 'PRE' WHEN start_date <= DATE '2021-12-31' THEN 'DURING' WHEN start_date IS NOT NULL THEN 'POST' END AS period,
        CASE WHEN design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start <= design_actual_end AND execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start <= execution_actual_end AND testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start <= testing_actual_end
        THEN greatest(design_actual_end, execution_actual_end, testing_actual_end)
           - least(design_actual_start, execution_actual_start, testing_actual_start) END AS d
      FROM cur)
SELECT period, count(*) AS n, count(d) AS n_completed, avg(d) AS mean_days, CAST(median(d) AS DOUBLE) AS median_days
FROM t GROUP BY period
