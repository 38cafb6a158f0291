-- Inventory chemicals with air-pollutant (hap) and hazardous-waste (rcra) flags.
WITH flags AS (
    SELECT tracking_number,
           bool_or(list_tag = 'caa_hap') AS hap,
           bool_or(starts_with(list_tag, 'rcra_')) AS rcra
    FROM substance_lists GROUP BY tracking_number
), inventory AS (
    SELECT tracking_number,
           CASE WHEN regexp_matches(chemical_id, '^[0-9]+$')
                THEN coalesce(nullif(ltrim(chemical_id, '0'), ''), '0') ELSE chemical_id END AS chemical_id
    FROM substance_lists WHERE list_tag = 'inventory' AND chemical_id IS NOT NULL
)
SELECT i.chemical_id, coalesce(bool_or(f.hap), false) AS hap, coalesce(bool_or(f.rcra), false) AS rcra
FROM inventory i LEFT JOIN flags f USING (tracking_number)
GROUP BY i.chemical_id
