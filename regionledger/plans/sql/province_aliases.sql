-- Names in force after the last change, each decided by its last line.
WITH alias_fields AS (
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
)
SELECT alias, province, changed_in FROM aliases
