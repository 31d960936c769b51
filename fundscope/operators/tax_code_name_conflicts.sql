-- Tax codes recorded under several normalised subject names.
WITH r AS (SELECT trim(tax_code) AS tax_code, project_id, upper(trim(regexp_replace(nfc_normalize(subject_name), '\s+', ' ', 'g'))) AS k
           FROM project_subjects WHERE tax_code IS NOT NULL AND trim(tax_code) <> ''),
g AS (SELECT tax_code, count(DISTINCT k) AS n_names, count(DISTINCT project_id) AS n_projects,
        list_sort(list(DISTINCT k)) AS names
      FROM r WHERE k <> '' GROUP BY tax_code)
SELECT * FROM g WHERE n_names >= 2
