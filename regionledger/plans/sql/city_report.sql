-- Totals per province and city; a shop line's city is the longest known one that follows its province.
WITH lines AS (
  SELECT 'bank' AS source, file_name, landed_at, value FROM loan_lines
  UNION ALL SELECT 'estate', file_name, landed_at, value FROM estate_lines
  UNION ALL SELECT 'network', file_name, landed_at, value FROM shop_lines
), split AS (
  SELECT source, file_name, landed_at, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM lines
), kept AS (
  SELECT source, f[22] AS province, f[19] AS city, f[5] AS amount FROM split
  WHERE source = 'bank' AND len(f) = 23 AND f[4] <> '' AND f[22] <> ''
  UNION ALL
  SELECT source, f[2], f[3], f[5] FROM split
  WHERE source = 'estate' AND len(f) = 9 AND f[2] <> '' AND f[5] <> ''
  UNION ALL
  SELECT source, CASE WHEN regexp_matches(f[4], '省|自治区') THEN regexp_extract(f[4], '(?s)^(.*?(?:省|自治区))', 1) WHEN contains(f[4], '市') THEN regexp_extract(f[4], '(?s)^(.*?市)', 1) ELSE f[4] END AS region, substr(f[4], length(region) + 1), f[8] FROM split
  WHERE source = 'network' AND len(f) = 10 AND f[4] <> '' AND f[8] <> ''
), valid AS (
  SELECT source, province, city, CAST(amount AS BIGINT) AS amount
  FROM kept WHERE regexp_full_match(amount, '[+-]?[0-9]+') AND try_cast(amount AS BIGINT) IS NOT NULL
), cities AS (
  SELECT DISTINCT province, city FROM valid WHERE source <> 'network' AND city <> ''
), behind AS (
  SELECT DISTINCT province, city AS rest FROM valid WHERE source = 'network'
), found AS (
  SELECT b.province, rest, c.city FROM behind b LEFT JOIN cities c ON b.province = c.province AND starts_with(rest, c.city)
  QUALIFY row_number() OVER (PARTITION BY b.province, rest ORDER BY length(c.city) DESC NULLS LAST) = 1
), placed AS (
  SELECT source, province, city, amount FROM valid WHERE source <> 'network'
  UNION ALL
  SELECT 'network', v.province, coalesce(f.city, ''), amount FROM valid v JOIN found f ON v.province = f.province AND v.city = rest
  WHERE source = 'network'
)
SELECT province, city,
       CAST(sum(amount) FILTER (WHERE source = 'bank') AS BIGINT) AS bank,
       CAST(sum(amount) FILTER (WHERE source = 'estate') AS BIGINT) AS estate,
       CAST(sum(amount) FILTER (WHERE source = 'network') AS BIGINT) AS network
FROM placed GROUP BY province, city
