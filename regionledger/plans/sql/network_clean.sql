-- Kept shop lines: 10 fields with address (3) and amount (7); address cut to its region.
WITH split AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM shop_lines)
SELECT CASE WHEN regexp_matches(f[4], '省|自治区') THEN regexp_extract(f[4], '(?s)^(.*?(?:省|自治区))', 1) WHEN contains(f[4], '市') THEN regexp_extract(f[4], '(?s)^(.*?市)', 1) ELSE f[4] END AS province, f[8] AS amount FROM split
WHERE len(f) = 10 AND f[4] <> '' AND f[8] <> ''
