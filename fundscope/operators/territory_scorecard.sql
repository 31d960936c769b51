-- One scorecard row per region of the lookup.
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
pr AS (SELECT lower(trim(region)) AS rk, count(*) AS n_projects, sum(public_funding) AS funding, sum(payments) AS payments,
         sum(payments) FILTER (WHERE payments IS NOT NULL AND net_public_funding IS NOT NULL) AS sp,
         sum(net_public_funding) FILTER (WHERE payments IS NOT NULL AND net_public_funding IS NOT NULL) AS sn,
         count(delay_days) AS n_assessed, count(*) FILTER (WHERE delay_days > 0) AS n_late
       FROM dly GROUP BY 1),
po AS (SELECT lower(trim(region)) AS rk, sum(population) AS population FROM population GROUP BY 1)
SELECT a.region, a.macro_area, coalesce(pr.n_projects, 0) AS n_projects,
  CAST(coalesce(pr.funding, 0) AS DECIMAL(28,2)) AS funding, CAST(coalesce(pr.payments, 0) AS DECIMAL(28,2)) AS payments,
  CAST(pr.sp AS DOUBLE) / NULLIF(CAST(pr.sn AS DOUBLE), 0) AS payment_ratio, CAST(pr.n_late AS DOUBLE) / NULLIF(CAST(pr.n_assessed AS DOUBLE), 0) AS late_rate,
  CAST(po.population AS BIGINT) AS population, CAST(coalesce(pr.funding, 0) AS DOUBLE) / NULLIF(CAST(po.population AS DOUBLE), 0) AS per_capita
FROM areas a LEFT JOIN pr ON pr.rk = lower(trim(a.region)) LEFT JOIN po ON po.rk = lower(trim(a.region))
