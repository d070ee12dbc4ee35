-- Kept loan lines: 23 fields with contract number (3) and province (21) present.
WITH split AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM loan_lines)
SELECT f[22] AS province, f[5] AS amount FROM split
WHERE len(f) = 23 AND f[4] <> '' AND f[22] <> ''
