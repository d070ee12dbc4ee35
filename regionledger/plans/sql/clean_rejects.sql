-- Dropped raw lines with the first rule they break.
WITH lines AS (
  SELECT 'bank' AS source, file_name, landed_at, value FROM loan_lines
  UNION ALL SELECT 'estate', file_name, landed_at, value FROM estate_lines
  UNION ALL SELECT 'network', file_name, landed_at, value FROM shop_lines
), split AS (
  SELECT source, file_name, landed_at, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM lines
), judged AS (
  SELECT source, file_name, value, CAST(len(f) AS INTEGER) AS n_fields,
    CASE
      WHEN len(f) <> CASE source WHEN 'bank' THEN 23 WHEN 'estate' THEN 9 ELSE 10 END THEN 'arity'
      WHEN coalesce(f[CASE source WHEN 'bank' THEN 22 WHEN 'estate' THEN 2 ELSE 4 END], '') = '' THEN 'missing_key'
      WHEN coalesce(f[CASE source WHEN 'bank' THEN 4 WHEN 'estate' THEN 5 ELSE 8 END], '') = '' THEN 'missing_required'
    END AS reason
  FROM split
)
SELECT * FROM judged WHERE reason IS NOT NULL
