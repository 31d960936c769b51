-- Current projects late in any phase, with the worst delay and the earliest phase causing it.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
dly AS (
  SELECT *, greatest(d_design, d_execution, d_testing) AS delay_days FROM (
    SELECT *,
      CASE WHEN design_planned_end IS NULL OR (design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start > design_actual_end) THEN NULL WHEN design_actual_end IS NOT NULL THEN design_actual_end - design_planned_end WHEN design_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - design_planned_end END AS d_design,
      CASE WHEN execution_planned_end IS NULL OR (execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start > execution_actual_end) THEN NULL WHEN execution_actual_end IS NOT NULL THEN execution_actual_end - execution_planned_end WHEN execution_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - execution_planned_end END AS d_execution,
      CASE WHEN testing_planned_end IS NULL OR (testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start > testing_actual_end) THEN NULL WHEN testing_actual_end IS NOT NULL THEN testing_actual_end - testing_planned_end WHEN testing_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - testing_planned_end END AS d_testing
    FROM cur) s
)
SELECT project_id, CAST(delay_days AS INTEGER) AS delay_days,
  CAST(coalesce((d_design > 0)::INT, 0) + coalesce((d_execution > 0)::INT, 0) + coalesce((d_testing > 0)::INT, 0) AS INTEGER) AS n_late_phases,
  CASE WHEN d_design = delay_days THEN 'design' WHEN d_execution = delay_days THEN 'execution' ELSE 'testing' END AS worst_phase
FROM dly WHERE delay_days > 0
