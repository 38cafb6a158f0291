-- Energy and solvent recovery units the chemical rules do not allow.
WITH units AS (
WITH maps AS (
    SELECT (SELECT map(list(old_code), list(nc)) FROM (SELECT old_code, min(new_code) AS nc FROM method_crosswalk
                                                       WHERE old_code IS NOT NULL GROUP BY old_code)) AS old_new,
           (SELECT map(list(old_code), list(nm)) FROM (SELECT old_code, min(old_name) AS nm FROM method_crosswalk
                                                       WHERE old_code IS NOT NULL AND old_name IS NOT NULL GROUP BY old_code)) AS old_name,
           (SELECT map(list(new_code), list(nm)) FROM (SELECT new_code, min(new_name) AS nm FROM method_crosswalk
                                                       WHERE new_name IS NOT NULL GROUP BY new_code)) AS new_name
), ws AS (
    SELECT CASE WHEN regexp_matches(report_id, '^[0-9]+(\.0*)?$') THEN coalesce(nullif(ltrim(regexp_replace(report_id, '\.0*$', ''), '0'), ''), '0') ELSE report_id END AS report_id, year, facility_id, CASE WHEN regexp_matches(CASE WHEN trim(naics) = '' OR naics = 'NA' THEN NULL ELSE naics END, '^[0-9]+(\.0*)?$') THEN coalesce(nullif(ltrim(regexp_replace(CASE WHEN trim(naics) = '' OR naics = 'NA' THEN NULL ELSE naics END, '\.0*$', ''), '0'), ''), '0') ELSE CASE WHEN trim(naics) = '' OR naics = 'NA' THEN NULL ELSE naics END END AS naics,
           CASE WHEN regexp_matches(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '^[0-9]+$') THEN coalesce(nullif(ltrim(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '0'), ''), '0') ELSE CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END END AS chemical_id, chemical_name, classification, is_metal, k
    FROM waste_streams, unnest([{'stream': 1, 'phase': s1_phase, 'conc': s1_concentration, 'eff': s1_efficiency, 'op': s1_operating_data, 'band': s1_band, 'methods': [s1_method_1, s1_method_2, s1_method_3, s1_method_4, s1_method_5, s1_method_6, s1_method_7, s1_method_8]}, {'stream': 2, 'phase': s2_phase, 'conc': s2_concentration, 'eff': s2_efficiency, 'op': s2_operating_data, 'band': s2_band, 'methods': [s2_method_1, s2_method_2, s2_method_3, s2_method_4, s2_method_5, s2_method_6, s2_method_7, s2_method_8]}, {'stream': 3, 'phase': s3_phase, 'conc': s3_concentration, 'eff': s3_efficiency, 'op': s3_operating_data, 'band': s3_band, 'methods': [s3_method_1, s3_method_2, s3_method_3, s3_method_4, s3_method_5, s3_method_6, s3_method_7, s3_method_8]}, {'stream': 4, 'phase': s4_phase, 'conc': s4_concentration, 'eff': s4_efficiency, 'op': s4_operating_data, 'band': s4_band, 'methods': [s4_method_1, s4_method_2, s4_method_3, s4_method_4, s4_method_5, s4_method_6, s4_method_7, s4_method_8]}, {'stream': 5, 'phase': s5_phase, 'conc': s5_concentration, 'eff': s5_efficiency, 'op': s5_operating_data, 'band': s5_band, 'methods': [s5_method_1, s5_method_2, s5_method_3, s5_method_4, s5_method_5, s5_method_6, s5_method_7, s5_method_8]}]) AS t(k)
), streams AS (
    SELECT report_id, year, facility_id, naics, chemical_id, chemical_name, classification, is_metal,
           k.stream AS slot, CASE WHEN trim(k.phase) = '' OR k.phase = 'NA' THEN NULL ELSE k.phase END AS phase, CASE WHEN trim(k.conc) = '' OR k.conc = 'NA' THEN NULL ELSE k.conc END AS conc, k.eff AS eff, k.op AS op,
           CASE WHEN trim(k.band) = '' OR k.band = 'NA' THEN NULL ELSE k.band END AS band,
           list_filter(k.methods, lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA') AS methods
    FROM ws
), filled AS (
    SELECT *, TRY_CAST(conc AS DOUBLE) AS conc_num, lower(CAST(eff AS VARCHAR)) LIKE '%nan%' AS eff_nan
    FROM streams
    WHERE phase IS NOT NULL OR len(methods) > 0 OR conc IS NOT NULL OR eff IS NOT NULL OR op IS NOT NULL
       OR band IS NOT NULL
), treatment AS (
    SELECT report_id, 'Treatment' AS activity, slot, year, facility_id, naics, chemical_id, chemical_name,
           classification, is_metal, phase, methods AS reported,
           CASE WHEN year <= 2004 THEN methods END AS old_chain,
           CASE WHEN year <= 2004
                THEN list_filter(list_transform(list_filter(methods, lambda x, i: list_position(methods, x) = i),
                                                lambda x: old_new[x]), lambda y: y IS NOT NULL)
                WHEN len(methods) = 1 AND old_new[methods[1]] IS NOT NULL
                THEN [old_new[methods[1]]]
                ELSE methods END AS new_chain,
           CASE WHEN year <= 2004 THEN CAST(abs(trunc(conc_num)) AS INTEGER) END AS concentration,
           CASE WHEN year <= 2004 AND eff IS NOT NULL AND NOT eff_nan THEN eff END AS efficiency,
           CASE WHEN year <= 2004 THEN CASE WHEN eff IS NULL OR eff_nan THEN NULL ELSE CASE WHEN abs(eff) <= 50 THEN 'E6' WHEN abs(eff) <= 95 THEN 'E5' WHEN abs(eff) <= 99 THEN 'E4' WHEN abs(eff) <= 99.99 THEN 'E3' WHEN abs(eff) <= 99.9999 THEN 'E2' ELSE 'E1' END END
                ELSE band END AS band,
           coalesce(op, false) AS operating_data,
           phase IS NOT NULL AND len(methods) > 0
             AND (year > 2004 OR (conc_num IS NOT NULL AND lower(CAST(conc_num AS VARCHAR)) NOT LIKE '%nan%'
                                  AND eff IS NOT NULL AND NOT eff_nan))
             AND (year <= 2004 OR coalesce(band IN ('E1', 'E2', 'E3', 'E4', 'E5', 'E6'), false))
             AND NOT (array_to_string(methods, ' + ') = 'INV' OR phase = 'INV' OR coalesce(conc = 'INV', false)
                      OR coalesce(band = 'INV', false)) AS ok
    FROM filled, maps
), rr AS (
    SELECT CASE WHEN regexp_matches(report_id, '^[0-9]+(\.0*)?$') THEN coalesce(nullif(ltrim(regexp_replace(report_id, '\.0*$', ''), '0'), ''), '0') ELSE report_id END AS report_id, year, facility_id, CASE WHEN regexp_matches(CASE WHEN trim(naics) = '' OR naics = 'NA' THEN NULL ELSE naics END, '^[0-9]+(\.0*)?$') THEN coalesce(nullif(ltrim(regexp_replace(CASE WHEN trim(naics) = '' OR naics = 'NA' THEN NULL ELSE naics END, '\.0*$', ''), '0'), ''), '0') ELSE CASE WHEN trim(naics) = '' OR naics = 'NA' THEN NULL ELSE naics END END AS naics,
           CASE WHEN regexp_matches(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '^[0-9]+$') THEN coalesce(nullif(ltrim(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '0'), ''), '0') ELSE CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END END AS chemical_id, chemical_name, classification, is_metal, s
    FROM release_reports,
         unnest([{'activity': 'Energy recovery', 'slot': 1, 'code': energy_method_1}, {'activity': 'Energy recovery', 'slot': 2, 'code': energy_method_2}, {'activity': 'Energy recovery', 'slot': 3, 'code': energy_method_3}, {'activity': 'Energy recovery', 'slot': 4, 'code': energy_method_4},
                 {'activity': 'Recycling', 'slot': 1, 'code': recycling_method_1}, {'activity': 'Recycling', 'slot': 2, 'code': recycling_method_2}, {'activity': 'Recycling', 'slot': 3, 'code': recycling_method_3}, {'activity': 'Recycling', 'slot': 4, 'code': recycling_method_4}, {'activity': 'Recycling', 'slot': 5, 'code': recycling_method_5}, {'activity': 'Recycling', 'slot': 6, 'code': recycling_method_6}, {'activity': 'Recycling', 'slot': 7, 'code': recycling_method_7}]) AS t(s)
), slots AS (
    SELECT report_id, s.activity AS activity, s.slot AS slot, year, facility_id, naics, chemical_id, chemical_name,
           classification, is_metal, CAST(NULL AS VARCHAR) AS phase, [s.code] AS reported,
           CASE WHEN year <= 2004 THEN [s.code] END AS old_chain,
           CASE WHEN year <= 2004
                THEN list_filter([old_new[s.code]], lambda y: y IS NOT NULL)
                ELSE [coalesce(old_new[s.code], s.code)] END AS new_chain,
           CAST(NULL AS INTEGER) AS concentration, CAST(NULL AS DOUBLE) AS efficiency, CAST(NULL AS VARCHAR) AS band,
           false AS operating_data, s.code <> 'INV' AS ok
    FROM rr, maps WHERE s.code IS NOT NULL AND trim(s.code) <> '' AND s.code <> 'NA'
), candidates AS (
    SELECT * FROM treatment UNION ALL SELECT * FROM slots
), passed AS (
    SELECT * FROM candidates
    WHERE ok AND coalesce(chemical_id NOT IN ('MIXTURE', 'TRD SECRT'), true) AND len(new_chain) > 0
      AND coalesce(regexp_matches(naics, '^3[123]'), false)
), uses AS (
    SELECT facility_id, CASE WHEN regexp_matches(report_id, '^[0-9]+(\.0*)?$') THEN coalesce(nullif(ltrim(regexp_replace(report_id, '\.0*$', ''), '0'), ''), '0') ELSE report_id END AS report_id, CASE WHEN regexp_matches(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '^[0-9]+$') THEN coalesce(nullif(ltrim(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '0'), ''), '0') ELSE CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END END AS chemical_id,
           bool_or(produced) AS produced, bool_or(imported) AS imported, bool_or(onsite_use) AS onsite_use,
           bool_or(sold) AS sold, bool_or(byproduct) AS byproduct, bool_or(manufactured_impurity) AS manufactured_impurity,
           bool_or(reactant) AS reactant, bool_or(formulation_component) AS formulation_component, bool_or(article_component) AS article_component,
           bool_or(repackaged) AS repackaged, bool_or(process_impurity) AS process_impurity, bool_or(recycled) AS recycled,
           bool_or(processing_aid) AS processing_aid, bool_or(manufacturing_aid) AS manufacturing_aid, bool_or(ancillary_use) AS ancillary_use
    FROM chemical_uses
    GROUP BY 1, 2, 3
)
SELECT p.report_id, p.activity, p.slot::INTEGER AS slot, p.year, p.facility_id, p.naics, p.chemical_id,
       p.chemical_name, p.classification, p.is_metal, u.produced, u.imported, u.onsite_use, u.sold, u.byproduct, u.manufactured_impurity, u.reactant, u.formulation_component, u.article_component, u.repackaged, u.process_impurity, u.recycled, u.processing_aid, u.manufacturing_aid, u.ancillary_use, p.phase,
       p.old_chain, p.new_chain,
       CASE WHEN p.old_chain IS NOT NULL
            THEN list_filter(list_transform(p.old_chain, lambda x: old_name[x]), lambda y: y IS NOT NULL)
            END AS old_names,
       list_filter(list_transform(p.new_chain, lambda x: new_name[x]), lambda y: y IS NOT NULL)
         AS new_names,
       p.concentration, p.efficiency, p.band, p.operating_data
FROM passed p CROSS JOIN maps JOIN uses u ON u.facility_id = p.facility_id AND u.report_id = p.report_id
                          AND u.chemical_id = p.chemical_id
)
SELECT u.report_id, u.activity, u.slot, u.new_chain[1] AS code
FROM units u
JOIN (SELECT CASE WHEN regexp_matches(chemical_id, '^[0-9]+$') THEN coalesce(nullif(ltrim(chemical_id, '0'), ''), '0')
                  ELSE chemical_id END AS chemical_id, energy_allowed, solvent_allowed
      FROM chemical_catalog) c ON c.chemical_id = u.chemical_id
WHERE u.activity <> 'Treatment'
  AND ((u.new_chain[1] IN ('U01', 'U02', 'U03') AND c.energy_allowed = false)
       OR (u.new_chain[1] = 'H20' AND c.solvent_allowed = false))
