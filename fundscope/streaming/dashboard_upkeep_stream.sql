WITH cur AS (
    SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1),
phase AS (
    SELECT *, [
        CASE WHEN design_planned_end IS NULL OR design_actual_start > design_actual_end THEN NULL
             WHEN design_actual_end IS NOT NULL THEN design_actual_end - design_planned_end
             WHEN design_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - design_planned_end END,
        CASE WHEN execution_planned_end IS NULL OR execution_actual_start > execution_actual_end THEN NULL
             WHEN execution_actual_end IS NOT NULL THEN execution_actual_end - execution_planned_end
             WHEN execution_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - execution_planned_end END,
        CASE WHEN testing_planned_end IS NULL OR testing_actual_start > testing_actual_end THEN NULL
             WHEN testing_actual_end IS NOT NULL THEN testing_actual_end - testing_planned_end
             WHEN testing_planned_end < DATE '2024-06-30' THEN DATE '2024-06-30' - testing_planned_end END] AS d
    FROM cur),
grouped AS (
    SELECT public_funding, payments, public_savings, list_max(d) AS delay, unnest([
        {'dimension': 'region', 'value': region}, {'dimension': 'municipality_code', 'value': municipality_code},
        {'dimension': 'month', 'value': strftime(start_date, '%Y-%m')}, {'dimension': 'sector', 'value': sector},
        {'dimension': 'subsector', 'value': subsector}, {'dimension': 'category', 'value': category},
        {'dimension': 'typology', 'value': typology}, {'dimension': 'nature', 'value': nature}], recursive := true)
    FROM phase)
SELECT dimension, value, count(*) AS n_projects, coalesce(sum(public_funding), 0) AS funding, coalesce(sum(payments), 0) AS payments,
       coalesce(sum(public_savings), 0) AS savings, count(delay) AS n_assessed, count(*) FILTER (delay > 0) AS n_late
FROM grouped GROUP BY dimension, value
