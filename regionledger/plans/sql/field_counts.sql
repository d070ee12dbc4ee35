-- Lines and files per source and field count.
WITH lines AS (
  SELECT 'bank' AS source, file_name, landed_at, value FROM loan_lines
  UNION ALL SELECT 'estate', file_name, landed_at, value FROM estate_lines
  UNION ALL SELECT 'network', file_name, landed_at, value FROM shop_lines
), split AS (
  SELECT source, file_name, landed_at, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM lines
)
SELECT source, CAST(len(f) AS INTEGER) AS n_fields, count(*) AS lines, count(DISTINCT file_name) AS files,
       len(f) = CASE source WHEN 'bank' THEN 23 WHEN 'estate' THEN 9 ELSE 10 END AS expected
FROM split GROUP BY source, len(f)
