-- Every raw fact line with its fields (trailing empty pieces dropped).
WITH lines AS (
  SELECT 'bank' AS source, file_name, landed_at, value FROM loan_lines
  UNION ALL SELECT 'estate', file_name, landed_at, value FROM estate_lines
  UNION ALL SELECT 'network', file_name, landed_at, value FROM shop_lines
), split AS (
  SELECT source, file_name, landed_at, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM lines
)
SELECT source, file_name, value, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM split
