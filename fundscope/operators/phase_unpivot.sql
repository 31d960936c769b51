-- One row per current project and life-cycle phase with its four dates.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT project_id, 1 AS phase_no, 'design' AS phase, design_planned_start AS planned_start, design_planned_end AS planned_end, design_actual_start AS actual_start, design_actual_end AS actual_end FROM cur
UNION ALL
SELECT project_id, 2 AS phase_no, 'execution' AS phase, execution_planned_start AS planned_start, execution_planned_end AS planned_end, execution_actual_start AS actual_start, execution_actual_end AS actual_end FROM cur
UNION ALL
SELECT project_id, 3 AS phase_no, 'testing' AS phase, testing_planned_start AS planned_start, testing_planned_end AS planned_end, testing_actual_start AS actual_start, testing_actual_end AS actual_end FROM cur
