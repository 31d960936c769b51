-- Every probe with the stored version of its URL.
WITH st AS (SELECT url, max(stored_ms) AS stored_ms FROM source_state GROUP BY url)
SELECT p.probe_id, p.url, p.probed_at, p.http_status, p.last_modified_ms, p.status, st.stored_ms
FROM probes p LEFT JOIN st ON st.url = p.url
