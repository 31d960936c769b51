-- Archive file name of each source URL and whether another URL shares it.
WITH n AS (
  SELECT url, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+')
    THEN regexp_extract(regexp_replace(regexp_replace(url, '[?#].*$', ''), '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+', ''), '([^/]*)$', 1)
    END AS file_name
  FROM sources)
SELECT url, file_name,
  coalesce((SELECT count(*) FROM n m WHERE m.file_name = n.file_name AND m.file_name <> '') > 1, false) AS name_collision
FROM n
