-- Change feed between each project's successive extracts.
WITH once AS (
  SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY project_id, extracted_at) = 1
),
w AS (
  SELECT project_id, extracted_at, payments,
    lag(extracted_at) OVER p AS previous_extracted_at,
    CAST(payments - lag(payments) OVER p AS DECIMAL(19,2)) AS payments_delta,
    CAST((lag(design_actual_end) OVER p IS NULL AND design_actual_end IS NOT NULL)::INT
       + (lag(execution_actual_end) OVER p IS NULL AND execution_actual_end IS NOT NULL)::INT
       + (lag(testing_actual_end) OVER p IS NULL AND testing_actual_end IS NOT NULL)::INT AS INTEGER) AS n_new_phase_ends
  FROM once WINDOW p AS (PARTITION BY project_id ORDER BY extracted_at)
)
SELECT project_id, extracted_at, previous_extracted_at, payments, payments_delta, n_new_phase_ends
FROM w WHERE previous_extracted_at IS NOT NULL
