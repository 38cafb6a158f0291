-- Establishments with 20 or more employees per listed manufacturing industry (2005).
SELECT naics, sum(trim(establishments)::BIGINT) AS establishments
FROM industry_census
WHERE year = 2005 AND listed AND regexp_matches(naics, '^3[123]')
  AND TRY_CAST(regexp_extract(trim(size_class), '^([0-9]+)', 1) AS INTEGER) >= 20
  AND regexp_matches(trim(establishments), '^[0-9]+$')
GROUP BY naics
