-- Survey totals in 2020 USD with activity and medium shares.
SELECT cost_kind, naics,
       (total - prevention - disposal) * 1.3514 * 1000000 AS total_usd,
       treatment / nullif(treatment + recycling, 0) AS p_treatment,
       recycling / nullif(treatment + recycling, 0) AS p_recycling,
       air / nullif(air + water + solid, 0) AS p_air,
       water / nullif(air + water + solid, 0) AS p_water,
       solid / nullif(air + water + solid, 0) AS p_solid,
       rse
FROM cost_surveys
WHERE regexp_matches(naics, '^[0-9]')
  AND total IS NOT NULL AND treatment IS NOT NULL AND prevention IS NOT NULL AND recycling IS NOT NULL
  AND disposal IS NOT NULL AND air IS NOT NULL AND water IS NOT NULL AND solid IS NOT NULL
