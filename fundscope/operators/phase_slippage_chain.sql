-- Per sector: late design followed by late execution and testing, against execution after an on-time design.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
d AS (SELECT sector, CASE WHEN design_planned_end IS NULL OR (design_actual_start IS NOT NULL AND design_actual_end IS NOT NULL AND design_actual_start > design_actual_end) THEN NULL WHEN design_actual_end IS NOT NULL THEN design_actual_end - design_planned_end WHEN design_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - design_planned_end END AS dd, CASE WHEN execution_planned_end IS NULL OR (execution_actual_start IS NOT NULL AND execution_actual_end IS NOT NULL AND execution_actual_start > execution_actual_end) THEN NULL WHEN execution_actual_end IS NOT NULL THEN execution_actual_end - execution_planned_end WHEN execution_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - execution_planned_end END AS de, CASE WHEN testing_planned_end IS NULL OR (testing_actual_start IS NOT NULL AND testing_actual_end IS NOT NULL AND testing_actual_start > testing_actual_end) THEN NULL WHEN testing_actual_end IS NOT NULL THEN testing_actual_end - testing_planned_end WHEN testing_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - testing_planned_end END AS dt FROM cur),
g AS (SELECT sector, count(*) AS n_projects,
        count(*) FILTER (WHERE dd > 0) AS n_design_late,
        count(*) FILTER (WHERE dd > 0 AND de > 0) AS n_then_execution_late,
        count(*) FILTER (WHERE dd > 0 AND de > 0 AND dt > 0) AS n_then_testing_late,
        count(*) FILTER (WHERE dd <= 0 AND de IS NOT NULL) AS on_time_assessed,
        count(*) FILTER (WHERE dd <= 0 AND de > 0) AS on_time_then_late
      FROM d GROUP BY sector)
SELECT sector, n_projects, n_design_late, n_then_execution_late, n_then_testing_late,
  CAST(n_then_execution_late AS DOUBLE) / NULLIF(CAST(n_design_late AS DOUBLE), 0) AS execution_late_after_late_design,
  CAST(n_then_testing_late AS DOUBLE) / NULLIF(CAST(n_then_execution_late AS DOUBLE), 0) AS testing_late_after_both,
  CAST(on_time_then_late AS DOUBLE) / NULLIF(CAST(on_time_assessed AS DOUBLE), 0) AS execution_late_after_on_time_design
FROM g
