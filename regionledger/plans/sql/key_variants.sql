-- Totals keys that are not revenue provinces, with the amount they carry and
-- whether stripping U+0000..U+0020, U+3000 and U+FEFF from both ends finds one.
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
), totals AS (
  SELECT source, province, CAST(sum(try_cast(amount AS BIGINT)) AS BIGINT) AS total
  FROM kept WHERE (regexp_full_match(amount, '[+-]?[0-9]+') AND try_cast(amount AS BIGINT) IS NOT NULL) GROUP BY source, province
), rev_file AS (
  SELECT line_no,
         CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS value
  FROM revenue_lines WHERE file_name = 'fiscal_revenue_2017.csv'
), rev_stop AS (
  SELECT coalesce(min(line_no), 2147483647) AS stop_at FROM rev_file WHERE value = ''
), rev_read AS (
  SELECT line_no, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM rev_file WHERE line_no < (SELECT stop_at FROM rev_stop)
), rev_parsed AS (
  SELECT line_no, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS province, f[2] AS revenue_text
  FROM rev_read
), rev AS (
  SELECT province, revenue_text, CAST(trunc(CAST(revenue_text AS DOUBLE) * 100000000) AS BIGINT) AS revenue_base
  FROM rev_parsed QUALIFY row_number() OVER (PARTITION BY province ORDER BY line_no DESC) = 1
), unmatched AS (
  SELECT source, province, total,
         regexp_replace(province, '^[\x00-\x20\x{3000}\x{feff}]+|[\x00-\x20\x{3000}\x{feff}]+$', '', 'g') AS normalized
  FROM totals WHERE province NOT IN (SELECT province FROM rev)
)
SELECT source, province, total, normalized, normalized IN (SELECT province FROM rev) AS recoverable
FROM unmatched
