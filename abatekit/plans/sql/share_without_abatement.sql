-- Per manufacturing industry (1994), percentage of (facility, industry) pairs without abatement.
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
