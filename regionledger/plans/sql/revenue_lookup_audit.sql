-- Status of every line of the 2017 revenue file.
WITH rev_file AS (
  SELECT line_no,
         CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS value
  FROM revenue_lines WHERE file_name = 'fiscal_revenue_2017.csv'
), rev_stop AS (
  SELECT coalesce(min(line_no), 2147483647) AS stop_at FROM rev_file WHERE value = ''
), keyed AS (
  SELECT line_no, line_no < (SELECT stop_at FROM rev_stop) AS is_read,
         CASE WHEN line_no < (SELECT stop_at FROM rev_stop)
              THEN regexp_replace((CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END)[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS province
  FROM rev_file
)
SELECT CAST(line_no AS INTEGER) AS line_no, province,
       CASE WHEN NOT is_read THEN 'after_stop'
            WHEN line_no = max(line_no) OVER (PARTITION BY province) THEN 'used'
            ELSE 'overridden' END AS status
FROM keyed
