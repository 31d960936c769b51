-- Subjects of both cycles, one per role and tax code, or per name where no code is known.
WITH r AS (
  SELECT project_id, upper(trim(role)) AS role, nullif(trim(tax_code), '') AS code,
    nullif(upper(trim(regexp_replace(nfc_normalize(subject_name), '\s+', ' ', 'g'))), '') AS k
  FROM (SELECT * FROM project_subjects UNION ALL SELECT * FROM earlier_subjects)
),
one AS (SELECT k, any_value(code) AS own FROM r WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT code) = 1),
n AS (SELECT project_id, role, r.k, coalesce(code, own) AS tax_code FROM r LEFT JOIN one ON r.k = one.k
      WHERE role IN ('BENEFICIARY', 'IMPLEMENTER'))
SELECT role || CASE WHEN tax_code IS NULL THEN ':NAME:' || k ELSE ':TAX:' || tax_code END AS node_id, role, tax_code,
  coalesce(list_sort(list(DISTINCT k) FILTER (k IS NOT NULL)), []) AS names, count(DISTINCT project_id) AS n_projects
FROM n WHERE tax_code IS NOT NULL OR k IS NOT NULL
GROUP BY ALL
