-- Distinct kept shop addresses with their region and row count.
WITH split AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM shop_lines)
SELECT f[4] AS address, CASE WHEN regexp_matches(f[4], '省|自治区') THEN regexp_extract(f[4], '(?s)^(.*?(?:省|自治区))', 1) WHEN contains(f[4], '市') THEN regexp_extract(f[4], '(?s)^(.*?市)', 1) ELSE f[4] END AS region, count(*) AS rows FROM split
WHERE len(f) = 10 AND f[4] <> '' AND f[8] <> '' GROUP BY f[4]
