-- 2017 revenue per province: last line before the first empty line wins.
WITH rev_file AS (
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
)
SELECT province, revenue_text, revenue_base FROM rev
