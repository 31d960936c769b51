-- Extract rows breaking each data-quality rule.
WITH once AS (
  SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY project_id, extracted_at) = 1
),
l AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY project_id ORDER BY extracted_at DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS min_later
  FROM once
),
ar AS (SELECT DISTINCT lower(trim(region)) AS rk FROM areas),
pc AS (SELECT DISTINCT municipality_code FROM population)
SELECT 'duplicate_row' AS rule, (SELECT count(*) FROM projects) - (SELECT count(*) FROM once) AS n_rows
UNION ALL SELECT 'late_row', count(*) FILTER (WHERE loaded_at > min_later) FROM l
UNION ALL SELECT 'missing_funding', count(*) FILTER (WHERE public_funding IS NULL) FROM once
UNION ALL SELECT 'zero_funding', count(*) FILTER (WHERE public_funding = 0) FROM once
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE public_funding < 0 OR net_public_funding < 0
                                                     OR public_savings < 0 OR payments < 0) FROM once
UNION ALL SELECT 'payments_above_net', count(*) FILTER (WHERE payments > net_public_funding) FROM once
UNION ALL SELECT 'net_above_gross', count(*) FILTER (WHERE net_public_funding > public_funding) FROM once
UNION ALL SELECT 'reversed_dates', count(*) FILTER (WHERE design_actual_start > design_actual_end
    OR execution_actual_start > execution_actual_end OR testing_actual_start > testing_actual_end) FROM once
UNION ALL SELECT 'missing_planned_end', count(*) FILTER (WHERE design_planned_end IS NULL
    OR execution_planned_end IS NULL OR testing_planned_end IS NULL) FROM once
UNION ALL SELECT 'unknown_region', count(*) FILTER (WHERE region IS NULL
    OR lower(trim(region)) NOT IN (SELECT rk FROM ar)) FROM once
UNION ALL SELECT 'unknown_municipality', count(*) FILTER (WHERE municipality_code IS NOT NULL
    AND municipality_code NOT IN (SELECT municipality_code FROM pc)) FROM once
