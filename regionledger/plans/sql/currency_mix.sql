-- Summed loan rows and amounts per province and currency.
WITH split AS (SELECT CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM loan_lines), kept AS (
  SELECT f[22] AS province, f[6] AS currency, f[5] AS amount FROM split
  WHERE len(f) = 23 AND f[4] <> '' AND f[22] <> ''
)
SELECT province, currency, count(*) AS rows, CAST(sum(CAST(amount AS BIGINT)) AS BIGINT) AS total
FROM kept WHERE (regexp_full_match(amount, '[+-]?[0-9]+') AND try_cast(amount AS BIGINT) IS NOT NULL) GROUP BY province, currency
