-- Twenty beneficiaries with the most late projects.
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
),
k AS (SELECT upper(trim(regexp_replace(nfc_normalize(beneficiary), '\s+', ' ', 'g'))) AS beneficiary_key, delay_days FROM dly),
g AS (SELECT beneficiary_key, count(*) AS n_projects, count(delay_days) AS n_assessed, count(*) FILTER (WHERE delay_days > 0) AS n_late,
        CAST(count(*) FILTER (WHERE delay_days > 0) AS DOUBLE) / NULLIF(CAST(count(delay_days) AS DOUBLE), 0) AS late_rate
      FROM k WHERE beneficiary_key IS NOT NULL AND beneficiary_key <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_late DESC, late_rate DESC NULLS LAST, beneficiary_key) AS INTEGER) AS rank,
  beneficiary_key, n_projects, n_assessed, n_late, late_rate
FROM g ORDER BY rank LIMIT 20
