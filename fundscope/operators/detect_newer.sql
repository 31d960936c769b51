-- Probes above the stored version and every earlier usable version of their URL.
WITH up AS (
  SELECT * FROM probes WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY probe_id) = 1
),
st AS (SELECT url, max(stored_ms) AS stored_ms FROM source_state GROUP BY url),
w AS (SELECT up.*, st.stored_ms,
        max(last_modified_ms) OVER (PARTITION BY up.url ORDER BY probed_at, probe_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM up LEFT JOIN st ON st.url = up.url),
p AS (SELECT *, greatest(stored_ms, seen) AS previous_ms FROM w)
SELECT probe_id, url, probed_at, last_modified_ms, previous_ms FROM p
WHERE previous_ms IS NULL OR last_modified_ms > previous_ms
