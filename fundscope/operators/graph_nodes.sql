-- One node per role and normalised subject name, with its number of projects.
WITH m AS (
  SELECT DISTINCT project_id, upper(trim(role)) AS role, upper(trim(regexp_replace(nfc_normalize(subject_name), '\s+', ' ', 'g'))) AS name_key
  FROM project_subjects WHERE upper(trim(role)) IN ('BENEFICIARY', 'IMPLEMENTER')
),
mm AS (SELECT *, role || ':' || name_key AS node_id FROM m WHERE name_key IS NOT NULL AND name_key <> ''),
nodes AS (SELECT node_id, role, name_key, count(*) AS n_projects FROM mm GROUP BY 1, 2, 3)
SELECT * FROM nodes
