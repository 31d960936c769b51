-- Beneficiary-implementer pairs weighted by the distinct projects they share.
WITH m AS (
  SELECT DISTINCT project_id, upper(trim(role)) AS role, upper(trim(regexp_replace(nfc_normalize(subject_name), '\s+', ' ', 'g'))) AS name_key
  FROM project_subjects WHERE upper(trim(role)) IN ('BENEFICIARY', 'IMPLEMENTER')
),
mm AS (SELECT *, role || ':' || name_key AS node_id FROM m WHERE name_key IS NOT NULL AND name_key <> ''),
edges AS (
  SELECT b.node_id AS src, i.node_id AS dst, count(*) AS weight
  FROM mm b JOIN mm i ON b.project_id = i.project_id AND b.role = 'BENEFICIARY' AND i.role = 'IMPLEMENTER'
  GROUP BY 1, 2)
SELECT * FROM edges
