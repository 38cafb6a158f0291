-- Twelve activity-by-medium cells per surveyed industry with their survey shares.
WITH s AS (
    SELECT cost_kind, naics,
           treatment / nullif(treatment + recycling, 0) AS p_treatment,
           recycling / nullif(treatment + recycling, 0) AS p_recycling,
           air / nullif(air + water + solid, 0) AS p_air,
           water / nullif(air + water + solid, 0) AS p_water,
           solid / nullif(air + water + solid, 0) AS p_solid
    FROM cost_surveys
    WHERE regexp_matches(naics, '^[0-9]')
      AND total IS NOT NULL AND treatment IS NOT NULL AND prevention IS NOT NULL AND recycling IS NOT NULL
      AND disposal IS NOT NULL AND air IS NOT NULL AND water IS NOT NULL AND solid IS NOT NULL
)
SELECT cost_kind, naics, a.activity, p.phase,
       CASE WHEN a.activity = 'Treatment' THEN p_treatment ELSE p_recycling END AS p_activity,
       CASE p.phase WHEN 'A' THEN p_air WHEN 'S' THEN p_solid ELSE p_water END AS p_medium
FROM s,
     (VALUES ('Treatment'), ('Energy recovery'), ('Recycling')) AS a(activity),
     (VALUES ('A'), ('W'), ('L'), ('S')) AS p(phase)
