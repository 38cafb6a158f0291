-- 2004 on-site percentage of managed mass per industry and activity (kg, nulls as 0).
WITH r AS (
    SELECT CASE WHEN regexp_matches(naics, '^[0-9]+(\.0*)?$')
                THEN coalesce(nullif(ltrim(regexp_replace(naics, '\.0*$', ''), '0'), ''), '0')
                ELSE naics END AS naics,
           CASE WHEN unit = 'Pounds' THEN 0.453592 WHEN unit = 'Grams' THEN 0.001 ELSE 1.0 END AS f,
           onsite_recycled, offsite_recycled, onsite_energy, offsite_energy, onsite_treated, offsite_treated
    FROM release_reports
    WHERE year = 2004 AND naics IS NOT NULL AND trim(naics) <> '' AND naics <> 'NA'
), long AS (
    SELECT naics, 'Recycling' AS activity, coalesce(onsite_recycled * f, 0) AS o, coalesce(offsite_recycled * f, 0) AS x FROM r
    UNION ALL SELECT naics, 'Energy recovery', coalesce(onsite_energy * f, 0), coalesce(offsite_energy * f, 0) FROM r
    UNION ALL SELECT naics, 'Treatment', coalesce(onsite_treated * f, 0), coalesce(offsite_treated * f, 0) FROM r
)
SELECT naics, activity, 100.0 * sum(o) / nullif(sum(o) + sum(x), 0) AS onsite_pct
FROM long GROUP BY naics, activity
