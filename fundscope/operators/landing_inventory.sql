-- Files per landing folder, not recursive.
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, count(*) AS n_files FROM archives GROUP BY 1
