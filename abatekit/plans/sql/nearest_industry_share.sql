-- Each selected industry's share without abatement, borrowed from the nearest codes when missing.
WITH targets AS (
SELECT naics, sum(trim(establishments)::BIGINT) AS establishments
FROM industry_census
WHERE year = 2005 AND listed AND regexp_matches(naics, '^3[123]')
  AND TRY_CAST(regexp_extract(trim(size_class), '^([0-9]+)', 1) AS INTEGER) >= 20
  AND regexp_matches(trim(establishments), '^[0-9]+$')
GROUP BY naics
), shares AS (
WITH r AS (
    SELECT facility_id,
           CASE WHEN regexp_matches(naics, '^[0-9]+(\.0*)?$')
                THEN coalesce(nullif(ltrim(regexp_replace(naics, '\.0*$', ''), '0'), ''), '0')
                ELSE naics END AS naics,
           onsite_managed, onsite_land
    FROM release_reports WHERE year = 1994
), g AS (
    SELECT facility_id, naics, sum(coalesce(onsite_managed, 0)) AS m, sum(coalesce(onsite_land, 0)) AS l
    FROM r WHERE regexp_matches(naics, '^3[123]') GROUP BY facility_id, naics
)
SELECT naics, 100.0 * count(*) FILTER (WHERE m = 0 AND l = 0) / count(*) AS pct_without,
       count(*) AS facilities
FROM g GROUP BY naics
HAVING count(*) FILTER (WHERE m = 0 AND l = 0) > 0
), matches AS (
    SELECT t.naics, k, avg(s.pct_without) AS share
    FROM (SELECT DISTINCT naics FROM targets) t, (VALUES (6), (5), (4), (3), (2)) AS ks(k), shares s
    WHERE (k = 6 AND s.naics = t.naics)
       OR (k < 6 AND length(t.naics) >= k AND length(s.naics) >= k AND s.naics[1:k] = t.naics[1:k])
    GROUP BY t.naics, k
), best AS (
    SELECT naics, arg_max(share, k) AS share, max(k) AS tier FROM matches GROUP BY naics
)
SELECT t.naics, b.share, coalesce(b.tier, 0) AS tier, b.share / 100.0 AS p_industry
FROM (SELECT DISTINCT naics FROM targets) t LEFT JOIN best b USING (naics)
