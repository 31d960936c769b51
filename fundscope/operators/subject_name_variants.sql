-- Normalised names written in several raw spellings.
WITH r AS (SELECT subject_name, upper(trim(regexp_replace(nfc_normalize(subject_name), '\s+', ' ', 'g'))) AS name_key FROM project_subjects),
g AS (SELECT name_key, count(DISTINCT subject_name) AS n_spellings, count(*) AS n_rows,
        list_sort(list(DISTINCT subject_name)) AS spellings
      FROM r WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key)
SELECT * FROM g WHERE n_spellings >= 2
