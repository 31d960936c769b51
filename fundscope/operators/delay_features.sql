-- Labelled examples for delay prediction: projects whose every planned end has passed.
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
l AS (SELECT *, CASE WHEN start_date < DATE '2020-01-01' THEN 'PRE' WHEN start_date <= DATE '2021-12-31' THEN 'DURING' WHEN start_date IS NOT NULL THEN 'POST' END AS period, md5(project_id) AS h FROM dly)
SELECT project_id, period, CAST(CASE WHEN delay_days > 0 THEN 1 ELSE 0 END AS INTEGER) AS label,
  CASE WHEN (instr('0123456789abcdef', substr(h, 1, 1)) - 1) * 16 + instr('0123456789abcdef', substr(h, 2, 1)) - 1 < 51
       THEN 'test' ELSE 'train' END AS split,
  region, sector, typology, nature, beneficiary_legal_form,
  CASE WHEN public_funding >= 0 THEN ln(1 + CAST(public_funding AS DOUBLE)) END AS log_funding,
  CAST(testing_planned_end - design_planned_start AS INTEGER) AS planned_days
FROM l
WHERE period IS NOT NULL AND delay_days IS NOT NULL
  AND design_planned_end IS NOT NULL AND execution_planned_end IS NOT NULL AND testing_planned_end IS NOT NULL
  AND greatest(design_planned_end, execution_planned_end, testing_planned_end) < DATE '2024-06-30'
