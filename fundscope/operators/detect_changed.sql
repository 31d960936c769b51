-- Probes whose version differs from the previous usable one of their URL (stored version first).
WITH up AS (
  SELECT * FROM probes WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY probe_id) = 1
),
st AS (SELECT url, max(stored_ms) AS stored_ms FROM source_state GROUP BY url),
w AS (SELECT up.*, st.stored_ms,
        lag(last_modified_ms) OVER (PARTITION BY up.url ORDER BY probed_at, probe_id) AS prev,
        row_number() OVER (PARTITION BY up.url ORDER BY probed_at, probe_id) AS rn
      FROM up LEFT JOIN st ON st.url = up.url),
p AS (SELECT *, CASE WHEN rn = 1 THEN stored_ms ELSE prev END AS previous_ms FROM w)
SELECT probe_id, url, probed_at, last_modified_ms, previous_ms FROM p
WHERE previous_ms IS DISTINCT FROM last_modified_ms
