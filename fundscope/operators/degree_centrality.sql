-- Degree, strength and degree over the size of the other side, for every node.
WITH m AS (
  SELECT DISTINCT project_id, upper(trim(role)) AS role, upper(trim(regexp_replace(nfc_normalize(subject_name), '\s+', ' ', 'g'))) AS name_key
  FROM project_subjects WHERE upper(trim(role)) IN ('BENEFICIARY', 'IMPLEMENTER')
),
mm AS (SELECT *, role || ':' || name_key AS node_id FROM m WHERE name_key IS NOT NULL AND name_key <> ''),
nodes AS (SELECT node_id, role, name_key, count(*) AS n_projects FROM mm GROUP BY 1, 2, 3),
edges AS (
  SELECT b.node_id AS src, i.node_id AS dst, count(*) AS weight
  FROM mm b JOIN mm i ON b.project_id = i.project_id AND b.role = 'BENEFICIARY' AND i.role = 'IMPLEMENTER'
  GROUP BY 1, 2),
und AS (SELECT src AS u, weight FROM edges UNION ALL SELECT dst, weight FROM edges),
deg AS (SELECT u, count(*) AS degree, sum(weight) AS strength FROM und GROUP BY u),
sides AS (SELECT role, count(*) AS n FROM nodes GROUP BY role)
SELECT n.node_id, n.role, coalesce(d.degree, 0) AS degree, CAST(coalesce(d.strength, 0) AS BIGINT) AS strength,
  CAST(coalesce(d.degree, 0) AS DOUBLE) / NULLIF((SELECT s.n FROM sides s WHERE s.role <> n.role), 0) AS centrality
FROM nodes n LEFT JOIN deg d ON d.u = n.node_id
