-- Delay frequency and intensity per gross-funding decile band.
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
f AS (SELECT * FROM dly WHERE public_funding IS NOT NULL),
e AS (SELECT quantile_cont(CAST(public_funding AS DOUBLE), 0.1) AS q1, quantile_cont(CAST(public_funding AS DOUBLE), 0.2) AS q2, quantile_cont(CAST(public_funding AS DOUBLE), 0.3) AS q3, quantile_cont(CAST(public_funding AS DOUBLE), 0.4) AS q4, quantile_cont(CAST(public_funding AS DOUBLE), 0.5) AS q5, quantile_cont(CAST(public_funding AS DOUBLE), 0.6) AS q6, quantile_cont(CAST(public_funding AS DOUBLE), 0.7) AS q7, quantile_cont(CAST(public_funding AS DOUBLE), 0.8) AS q8, quantile_cont(CAST(public_funding AS DOUBLE), 0.9) AS q9 FROM f),
b AS (SELECT f.*, CAST(1 + (CAST(public_funding AS DOUBLE) > q1)::INT + (CAST(public_funding AS DOUBLE) > q2)::INT + (CAST(public_funding AS DOUBLE) > q3)::INT + (CAST(public_funding AS DOUBLE) > q4)::INT + (CAST(public_funding AS DOUBLE) > q5)::INT + (CAST(public_funding AS DOUBLE) > q6)::INT + (CAST(public_funding AS DOUBLE) > q7)::INT + (CAST(public_funding AS DOUBLE) > q8)::INT + (CAST(public_funding AS DOUBLE) > q9)::INT AS INTEGER) AS band FROM f, e)
SELECT band, count(*) AS n_projects, min(public_funding) AS min_funding, max(public_funding) AS max_funding,
  count(delay_days) AS n_assessed, count(*) FILTER (WHERE delay_days > 0) AS n_late, CAST(count(*) FILTER (WHERE delay_days > 0) AS DOUBLE) / NULLIF(CAST(count(delay_days) AS DOUBLE), 0) AS late_rate,
  avg(delay_days) FILTER (WHERE delay_days > 0) AS intensity
FROM b GROUP BY band
