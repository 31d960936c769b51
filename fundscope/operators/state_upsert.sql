-- New version state: largest of stored and usable probed versions per URL.
SELECT url, max(stored_ms) AS stored_ms FROM (
  SELECT url, stored_ms FROM source_state
  UNION ALL SELECT url, last_modified_ms FROM probes WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL) u
GROUP BY url
