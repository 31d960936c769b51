-- First arriving extract row of each project that shows it late, the clock being the row's extract date.
WITH d AS (
  SELECT project_id, extracted_at, loaded_at,
    greatest(CASE WHEN design_planned_end IS NULL OR (design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start > design_actual_end) THEN NULL WHEN design_actual_end IS NOT NULL THEN design_actual_end - design_planned_end WHEN design_planned_end < CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) THEN CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) - design_planned_end END, CASE WHEN execution_planned_end IS NULL OR (execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start > execution_actual_end) THEN NULL WHEN execution_actual_end IS NOT NULL THEN execution_actual_end - execution_planned_end WHEN execution_planned_end < CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) THEN CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) - execution_planned_end END, CASE WHEN testing_planned_end IS NULL OR (testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start > testing_actual_end) THEN NULL WHEN testing_actual_end IS NOT NULL THEN testing_actual_end - testing_planned_end WHEN testing_planned_end < CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) THEN CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) - testing_planned_end END) AS delay_days
  FROM projects
)
SELECT project_id, extracted_at, loaded_at, CAST(delay_days AS INTEGER) AS delay_days FROM d
WHERE delay_days > 0
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY loaded_at, extracted_at) = 1
