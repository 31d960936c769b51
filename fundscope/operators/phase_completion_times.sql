WITH cur AS (
    SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1),
spans AS (
    SELECT start_date, unnest([
        {'phase': 'design', 's': design_actual_start, 'e': design_actual_end},
        {'phase': 'execution', 's': execution_actual_start, 'e': execution_actual_end},
        {'phase': 'testing', 's': testing_actual_start, 'e': testing_actual_end},
        {'phase': 'project', 's': least(design_actual_start, execution_actual_start, testing_actual_start),
         'e': CASE WHEN design_actual_end IS NOT NULL AND execution_actual_end IS NOT NULL AND testing_actual_end IS NOT NULL
                   THEN greatest(design_actual_end, execution_actual_end, testing_actual_end) END}], recursive := true)
    FROM cur),
lasting AS (
    SELECT CASE WHEN start_date < DATE '2020-01-01' THEN 'PRE' WHEN start_date <= DATE '2021-12-31' THEN 'DURING'
                WHEN start_date IS NOT NULL THEN 'POST' END AS period,
           phase, date_diff('day', s, coalesce(e, DATE '2024-06-30')) AS days, e IS NOT NULL AS finished
    FROM spans WHERE s <= DATE '2024-06-30' AND (e IS NULL OR e >= s)),
ends AS (
    SELECT u.period, u.phase, u.days, count(*) FILTER (u.finished) AS f,
           (SELECT count(*) FROM lasting v WHERE v.period IS NOT DISTINCT FROM u.period AND v.phase = u.phase AND v.days >= u.days) AS r
    FROM lasting u GROUP BY u.period, u.phase, u.days),
steps AS (
    SELECT *, product(1 - f / r) OVER (PARTITION BY period, phase ORDER BY days) AS s FROM ends)
SELECT n.period, n.phase, n.n, n.n_open,
       (SELECT min(days) FROM steps t WHERE t.period IS NOT DISTINCT FROM n.period AND t.phase = n.phase AND s <= 0.5 + 1e-9)::INT AS median_days,
       coalesce((SELECT min(s) FROM steps t WHERE t.period IS NOT DISTINCT FROM n.period AND t.phase = n.phase AND days <= 365), 1.0) AS open_after_year
FROM (SELECT period, phase, count(*) AS n, count(*) FILTER (NOT finished) AS n_open FROM lasting GROUP BY period, phase) n
