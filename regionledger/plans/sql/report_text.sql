-- Report text lines in province byte order, numbers in JVM double text.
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
), wide AS (
  SELECT province,
         max(total) FILTER (WHERE source = 'bank') AS bank,
         max(total) FILTER (WHERE source = 'estate') AS estate,
         max(total) FILTER (WHERE source = 'network') AS network
  FROM totals GROUP BY province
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
), report AS (
  SELECT province, CAST(revenue_base // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue, CAST(bank // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS bank, CAST(estate // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS estate, CAST(network // 1000000 AS DOUBLE) / CAST(100 AS DOUBLE) AS network
  FROM wide JOIN rev USING (province)
  WHERE bank IS NOT NULL AND estate IS NOT NULL AND network IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY province) AS INTEGER) AS line_no,
       province || ',' || (CASE WHEN abs(revenue) >= 10000000 THEN (CASE WHEN revenue < 0 THEN '-' ELSE '' END) || substr(rtrim(split_part(CAST(abs(revenue) AS VARCHAR), '.', 1) || split_part(CAST(abs(revenue) AS VARCHAR), '.', 2), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(split_part(CAST(abs(revenue) AS VARCHAR), '.', 1) || split_part(CAST(abs(revenue) AS VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(revenue) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(revenue AS VARCHAR) END) || ',' || (CASE WHEN abs(bank) >= 10000000 THEN (CASE WHEN bank < 0 THEN '-' ELSE '' END) || substr(rtrim(split_part(CAST(abs(bank) AS VARCHAR), '.', 1) || split_part(CAST(abs(bank) AS VARCHAR), '.', 2), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(split_part(CAST(abs(bank) AS VARCHAR), '.', 1) || split_part(CAST(abs(bank) AS VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(bank) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(bank AS VARCHAR) END) || ','
       || (CASE WHEN abs(estate) >= 10000000 THEN (CASE WHEN estate < 0 THEN '-' ELSE '' END) || substr(rtrim(split_part(CAST(abs(estate) AS VARCHAR), '.', 1) || split_part(CAST(abs(estate) AS VARCHAR), '.', 2), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(split_part(CAST(abs(estate) AS VARCHAR), '.', 1) || split_part(CAST(abs(estate) AS VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(estate) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(estate AS VARCHAR) END) || ',' || (CASE WHEN abs(network) >= 10000000 THEN (CASE WHEN network < 0 THEN '-' ELSE '' END) || substr(rtrim(split_part(CAST(abs(network) AS VARCHAR), '.', 1) || split_part(CAST(abs(network) AS VARCHAR), '.', 2), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(split_part(CAST(abs(network) AS VARCHAR), '.', 1) || split_part(CAST(abs(network) AS VARCHAR), '.', 2), '0'), 2), ''), '0') || 'E' || CAST(length(split_part(CAST(abs(network) AS VARCHAR), '.', 1)) - 1 AS VARCHAR) ELSE CAST(network AS VARCHAR) END) AS value
FROM report
