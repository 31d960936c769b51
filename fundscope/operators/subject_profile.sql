-- Ten best-funded beneficiaries and implementers within each legal form.
WITH cur AS (
  SELECT * FROM projects
  QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY extracted_at DESC) = 1
),
e AS (SELECT 'BENEFICIARY' AS role, beneficiary_legal_form AS legal_form, upper(trim(regexp_replace(nfc_normalize(beneficiary), '\s+', ' ', 'g'))) AS name_key, public_funding FROM cur
      UNION ALL SELECT 'IMPLEMENTER', implementer_legal_form, upper(trim(regexp_replace(nfc_normalize(implementer), '\s+', ' ', 'g'))), public_funding FROM cur),
g AS (SELECT role, legal_form, name_key, count(*) AS n_projects, CAST(coalesce(sum(public_funding), 0) AS DECIMAL(28,2)) AS funding
      FROM e WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY role, legal_form ORDER BY funding DESC, name_key) AS rank FROM g)
SELECT role, legal_form, CAST(rank AS INTEGER) AS rank, name_key, n_projects, funding FROM r WHERE rank <= 10
