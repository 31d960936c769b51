-- Probe outcomes per URL with failure rate and the latest good version.
WITH once AS (SELECT * FROM probes QUALIFY row_number() OVER (PARTITION BY probe_id) = 1)
SELECT url, count(*) AS n_probes,
  count(*) FILTER (WHERE status = 'ok') AS n_ok,
  count(*) FILTER (WHERE status = 'no_header') AS n_no_header,
  count(*) FILTER (WHERE status = 'http_error') AS n_http_error,
  count(*) FILTER (WHERE status = 'failed') AS n_failed,
  CAST(count(*) - count(*) FILTER (WHERE status = 'ok') AS DOUBLE) / count(*) AS failure_rate,
  max(probed_at) FILTER (WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL) AS last_ok_at,
  arg_max(last_modified_ms, (probed_at, probe_id)) FILTER (WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL) AS last_version,
  max(last_modified_ms) FILTER (WHERE status = 'ok' AND http_status = 200 AND last_modified_ms IS NOT NULL) AS max_version
FROM once GROUP BY url
