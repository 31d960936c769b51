-- Status, delay and duration of every phase of every current project as of 2024-06-30.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT project_id, 'design' AS phase, CASE WHEN design_planned_end IS NULL OR (design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start > design_actual_end) THEN 'unknown' WHEN design_actual_end IS NOT NULL THEN 'finished' WHEN design_planned_end < DATE '2024-06-30' THEN 'overdue' ELSE 'not_due' END AS status, CAST(CASE WHEN design_planned_end IS NULL OR (design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start > design_actual_end) THEN NULL WHEN design_actual_end IS NOT NULL THEN design_actual_end - design_planned_end WHEN design_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - design_planned_end END AS INTEGER) AS delay_days, CAST(CASE WHEN design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start <= design_actual_end THEN design_actual_end - design_actual_start END AS INTEGER) AS duration_days FROM cur
UNION ALL
SELECT project_id, 'execution' AS phase, CASE WHEN execution_planned_end IS NULL OR (execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start > execution_actual_end) THEN 'unknown' WHEN execution_actual_end IS NOT NULL THEN 'finished' WHEN execution_planned_end < DATE '2024-06-30' THEN 'overdue' ELSE 'not_due' END AS status, CAST(CASE WHEN execution_planned_end IS NULL OR (execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start > execution_actual_end) THEN NULL WHEN execution_actual_end IS NOT NULL THEN execution_actual_end - execution_planned_end WHEN execution_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - execution_planned_end END AS INTEGER) AS delay_days, CAST(CASE WHEN execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start <= execution_actual_end THEN execution_actual_end - execution_actual_start END AS INTEGER) AS duration_days FROM cur
UNION ALL
SELECT project_id, 'testing' AS phase, CASE WHEN testing_planned_end IS NULL OR (testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start > testing_actual_end) THEN 'unknown' WHEN testing_actual_end IS NOT NULL THEN 'finished' WHEN testing_planned_end < DATE '2024-06-30' THEN 'overdue' ELSE 'not_due' END AS status, CAST(CASE WHEN testing_planned_end IS NULL OR (testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start > testing_actual_end) THEN NULL WHEN testing_actual_end IS NOT NULL THEN testing_actual_end - testing_planned_end WHEN testing_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - testing_planned_end END AS INTEGER) AS delay_days, CAST(CASE WHEN testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start <= testing_actual_end THEN testing_actual_end - testing_actual_start END AS INTEGER) AS duration_days FROM cur
