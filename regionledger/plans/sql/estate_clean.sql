-- Kept estate lines: 9 fields with province (1) and investment (4) present.
WITH split AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM estate_lines)
SELECT f[2] AS province, f[5] AS amount FROM split
WHERE len(f) = 9 AND f[2] <> '' AND f[5] <> ''
