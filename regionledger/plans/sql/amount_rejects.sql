-- Kept rows whose amount is not a valid 64-bit integer.
WITH lines AS (
  SELECT 'bank' AS source, file_name, landed_at, value FROM loan_lines
  UNION ALL SELECT 'estate', file_name, landed_at, value FROM estate_lines
  UNION ALL SELECT 'network', file_name, landed_at, value FROM shop_lines
), split AS (
  SELECT source, file_name, landed_at, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM lines
), kept AS (
  SELECT source, file_name, landed_at, f[22] AS province, f[5] AS amount FROM split
  WHERE source = 'bank' AND len(f) = 23 AND f[4] <> '' AND f[22] <> ''
  UNION ALL
  SELECT source, file_name, landed_at, f[2], f[5] FROM split
  WHERE source = 'estate' AND len(f) = 9 AND f[2] <> '' AND f[5] <> ''
  UNION ALL
  SELECT source, file_name, landed_at, CASE WHEN regexp_matches(f[4], '省|自治区') THEN regexp_extract(f[4], '(?s)^(.*?(?:省|自治区))', 1) WHEN contains(f[4], '市') THEN regexp_extract(f[4], '(?s)^(.*?市)', 1) ELSE f[4] END, f[8] FROM split
  WHERE source = 'network' AND len(f) = 10 AND f[4] <> '' AND f[8] <> ''
)
SELECT source, file_name, province, amount FROM kept WHERE NOT (regexp_full_match(amount, '[+-]?[0-9]+') AND try_cast(amount AS BIGINT) IS NOT NULL)
