-- Sources to download and why: newer version, forced, or no archive held.
WITH rv AS (SELECT url, max(last_modified_ms) AS remote_ms FROM probes WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL GROUP BY url),
st AS (SELECT url, max(stored_ms) AS stored_ms FROM source_state GROUP BY url),
r AS (SELECT s.url,
        CASE WHEN rv.remote_ms IS NOT NULL AND (st.stored_ms IS NULL OR rv.remote_ms > st.stored_ms) THEN 'newer'
             WHEN s.force THEN 'forced'
             WHEN NOT EXISTS (SELECT 1 FROM archives a WHERE a.source_url = s.url) THEN 'missing' END AS reason
      FROM sources s LEFT JOIN rv ON rv.url = s.url LEFT JOIN st ON st.url = s.url)
SELECT url, reason FROM r WHERE reason IS NOT NULL
