-- Treated-stream donor counts per (year, chemical, industry, phase, incineration).
WITH s AS (
    SELECT year, naics, chemical_id, k.stream, k.phase, k.conc, k.eff, k.band, k.methods
    FROM waste_streams,
         unnest([
           {'stream': 1, 'phase': s1_phase, 'conc': s1_concentration, 'eff': s1_efficiency, 'band': s1_band,
            'methods': [s1_method_1, s1_method_2, s1_method_3, s1_method_4, s1_method_5, s1_method_6, s1_method_7, s1_method_8]},
           {'stream': 2, 'phase': s2_phase, 'conc': s2_concentration, 'eff': s2_efficiency, 'band': s2_band,
            'methods': [s2_method_1, s2_method_2, s2_method_3, s2_method_4, s2_method_5, s2_method_6, s2_method_7, s2_method_8]},
           {'stream': 3, 'phase': s3_phase, 'conc': s3_concentration, 'eff': s3_efficiency, 'band': s3_band,
            'methods': [s3_method_1, s3_method_2, s3_method_3, s3_method_4, s3_method_5, s3_method_6, s3_method_7, s3_method_8]},
           {'stream': 4, 'phase': s4_phase, 'conc': s4_concentration, 'eff': s4_efficiency, 'band': s4_band,
            'methods': [s4_method_1, s4_method_2, s4_method_3, s4_method_4, s4_method_5, s4_method_6, s4_method_7, s4_method_8]},
           {'stream': 5, 'phase': s5_phase, 'conc': s5_concentration, 'eff': s5_efficiency, 'band': s5_band,
            'methods': [s5_method_1, s5_method_2, s5_method_3, s5_method_4, s5_method_5, s5_method_6, s5_method_7, s5_method_8]}
         ]) AS t(k)
), clean AS (
    SELECT year,
           CASE WHEN regexp_matches(naics, '^[0-9]+(\.0*)?$')
                THEN coalesce(nullif(ltrim(regexp_replace(naics, '\.0*$', ''), '0'), ''), '0')
                WHEN trim(naics) = '' OR naics = 'NA' THEN NULL ELSE naics END AS naics,
           CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL
                WHEN regexp_matches(chemical_id, '^[0-9]+$') THEN coalesce(nullif(ltrim(chemical_id, '0'), ''), '0')
                ELSE chemical_id END AS chemical_id,
           CASE WHEN trim(phase) = '' OR phase = 'NA' THEN NULL ELSE phase END AS phase,
           TRY_CAST(CASE WHEN trim(conc) = '' OR conc = 'NA' THEN NULL ELSE conc END AS DOUBLE) AS conc,
           lower(CAST(eff AS VARCHAR)) LIKE '%nan%' AS eff_nan, eff,
           CASE WHEN trim(band) = '' OR band = 'NA' THEN NULL ELSE band END AS band,
           list_filter(methods, lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA') AS m
    FROM s
), donors AS (
    SELECT year, naics, chemical_id, phase,
           CASE WHEN year <= 2004 THEN len(list_filter(m, lambda c: c = 'A01' OR starts_with(c, 'F'))) > 0
                ELSE len(list_filter(m, lambda c: c IN ('A01', 'H040', 'H076', 'H122'))) > 0 END AS incineration
    FROM clean
    WHERE phase IS NOT NULL
      AND CASE WHEN year <= 2004
               THEN naics IS NOT NULL AND chemical_id IS NOT NULL AND conc IS NOT NULL
                    AND lower(CAST(conc AS VARCHAR)) NOT LIKE '%nan%' AND eff IS NOT NULL AND NOT eff_nan
               ELSE band IS NOT NULL END
)
SELECT year, chemical_id, naics, phase, incineration, count(*) AS n
FROM donors
WHERE year IS NOT NULL AND chemical_id IS NOT NULL AND naics IS NOT NULL
GROUP BY year, chemical_id, naics, phase, incineration
