-- The current-projects table after upserting every extract batch: one row per project from its latest extract.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
)
SELECT * FROM cur
