-- Readable method names of recoded chains, joined by ' + '.
WITH maps AS (
    SELECT (SELECT map(list(old_code), list(nc)) FROM (SELECT old_code, min(new_code) AS nc FROM method_crosswalk
                                                       WHERE old_code IS NOT NULL GROUP BY old_code)) AS old_new,
           (SELECT map(list(old_code), list(nm)) FROM (SELECT old_code, min(old_name) AS nm FROM method_crosswalk
                                                       WHERE old_code IS NOT NULL AND old_name IS NOT NULL GROUP BY old_code)) AS old_name,
           (SELECT map(list(new_code), list(nm)) FROM (SELECT new_code, min(new_name) AS nm FROM method_crosswalk
                                                       WHERE new_name IS NOT NULL GROUP BY new_code)) AS new_name
), ws AS (
    SELECT report_id, year, facility_id, naics, chemical_id, k
    FROM waste_streams, unnest([{'stream': 1, 'phase': s1_phase, 'conc': s1_concentration, 'eff': s1_efficiency, 'op': s1_operating_data, 'band': s1_band, 'methods': [s1_method_1, s1_method_2, s1_method_3, s1_method_4, s1_method_5, s1_method_6, s1_method_7, s1_method_8]}, {'stream': 2, 'phase': s2_phase, 'conc': s2_concentration, 'eff': s2_efficiency, 'op': s2_operating_data, 'band': s2_band, 'methods': [s2_method_1, s2_method_2, s2_method_3, s2_method_4, s2_method_5, s2_method_6, s2_method_7, s2_method_8]}, {'stream': 3, 'phase': s3_phase, 'conc': s3_concentration, 'eff': s3_efficiency, 'op': s3_operating_data, 'band': s3_band, 'methods': [s3_method_1, s3_method_2, s3_method_3, s3_method_4, s3_method_5, s3_method_6, s3_method_7, s3_method_8]}, {'stream': 4, 'phase': s4_phase, 'conc': s4_concentration, 'eff': s4_efficiency, 'op': s4_operating_data, 'band': s4_band, 'methods': [s4_method_1, s4_method_2, s4_method_3, s4_method_4, s4_method_5, s4_method_6, s4_method_7, s4_method_8]}, {'stream': 5, 'phase': s5_phase, 'conc': s5_concentration, 'eff': s5_efficiency, 'op': s5_operating_data, 'band': s5_band, 'methods': [s5_method_1, s5_method_2, s5_method_3, s5_method_4, s5_method_5, s5_method_6, s5_method_7, s5_method_8]}]) AS t(k)
), streams AS (
    SELECT report_id, year, facility_id, naics, chemical_id, k.stream AS stream, CASE WHEN trim(k.phase) = '' OR k.phase = 'NA' THEN NULL ELSE k.phase END AS phase,
           CASE WHEN trim(k.conc) = '' OR k.conc = 'NA' THEN NULL ELSE k.conc END AS conc, k.eff AS eff, k.op AS op, CASE WHEN trim(k.band) = '' OR k.band = 'NA' THEN NULL ELSE k.band END AS band,
           list_filter(k.methods, lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA') AS methods
    FROM ws
), filled AS (
    SELECT * FROM streams
    WHERE phase IS NOT NULL OR len(methods) > 0 OR conc IS NOT NULL OR eff IS NOT NULL OR op IS NOT NULL
       OR band IS NOT NULL
)
, chains AS (
    SELECT report_id, stream, methods AS old_chain,
           list_filter(list_transform(list_filter(methods, lambda x, i: list_position(methods, x) = i),
                                      lambda x: old_new[x]), lambda y: y IS NOT NULL) AS new_chain
    FROM filled, maps
    WHERE year <= 2004 AND len(methods) > 0
    UNION ALL
    SELECT report_id, stream, NULL AS old_chain,
           CASE WHEN len(methods) = 1 AND old_new[methods[1]] IS NOT NULL THEN [old_new[methods[1]]] ELSE methods END
    FROM filled, maps
    WHERE year > 2004 AND len(methods) > 0
)
SELECT report_id, stream,
       array_to_string(list_filter(list_transform(new_chain, lambda x: new_name[x]), lambda y: y IS NOT NULL), ' + ')
         AS new_names_text,
       CASE WHEN old_chain IS NOT NULL
            THEN array_to_string(list_filter(list_transform(old_chain, lambda x: old_name[x]), lambda y: y IS NOT NULL), ' + ')
            END AS old_names_text
FROM chains, maps
WHERE len(new_chain) > 0 OR old_chain IS NULL
