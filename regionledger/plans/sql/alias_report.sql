-- The report with every totals key counted for the province of the longest name it begins with.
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
), alias_fields AS (
  SELECT file_name, line_no, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM alias_lines
), alias_read AS (
  SELECT file_name, line_no, regexp_replace(f[1], '^[\x00-\x20\x{3000}\x{FEFF}]+|[\x00-\x20\x{3000}\x{FEFF}]+$', '', 'g') AS alias,
         regexp_replace(f[2], '^[\x00-\x20\x{3000}\x{FEFF}]+|[\x00-\x20\x{3000}\x{FEFF}]+$', '', 'g') AS province
  FROM alias_fields
), alias_decided AS (
  SELECT alias, province, file_name AS changed_in FROM alias_read WHERE alias <> ''
  QUALIFY row_number() OVER (PARTITION BY alias ORDER BY file_name DESC, line_no DESC) = 1
), aliases AS (
  SELECT alias, province, changed_in FROM alias_decided WHERE province <> ''
), names AS (
  SELECT province AS name, province AS place FROM rev WHERE province <> ''
  UNION ALL SELECT alias, province FROM aliases WHERE alias NOT IN (SELECT province FROM rev)
), keys AS (
  SELECT DISTINCT province AS raw, regexp_replace(province, '^[\x00-\x20\x{3000}\x{FEFF}]+|[\x00-\x20\x{3000}\x{FEFF}]+$', '', 'g') AS key FROM totals
), best AS (
  SELECT raw, key, place FROM keys LEFT JOIN names ON starts_with(key, name)
  QUALIFY row_number() OVER (PARTITION BY raw ORDER BY length(name) DESC NULLS LAST) = 1
), placed AS (
  SELECT source, coalesce(place, key) AS province, CAST(sum(total) AS BIGINT) AS total
  FROM totals JOIN best ON province = raw GROUP BY ALL
), wide AS (
  SELECT province,
         max(total) FILTER (WHERE source = 'bank') AS bank,
         max(total) FILTER (WHERE source = 'estate') AS estate,
         max(total) FILTER (WHERE source = 'network') AS network
  FROM placed GROUP BY province
)
SELECT province, CAST(revenue_base // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue, CAST(bank // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS bank, CAST(estate // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS estate, CAST(network // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS network
FROM wide JOIN rev USING (province)
WHERE bank IS NOT NULL AND estate IS NOT NULL AND network IS NOT NULL
