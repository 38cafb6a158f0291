-- Stream rows with the use flags of their report (repeated use rows once).
WITH ws AS (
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
, keyed AS (
    SELECT CASE WHEN regexp_matches(report_id, '^[0-9]+(\.0*)?$') THEN coalesce(nullif(ltrim(regexp_replace(report_id, '\.0*$', ''), '0'), ''), '0') ELSE report_id END AS report_id, stream, facility_id, CASE WHEN regexp_matches(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '^[0-9]+$') THEN coalesce(nullif(ltrim(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '0'), ''), '0') ELSE CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END END AS chemical_id
    FROM filled
), uses AS (
    SELECT DISTINCT facility_id, CASE WHEN regexp_matches(report_id, '^[0-9]+(\.0*)?$') THEN coalesce(nullif(ltrim(regexp_replace(report_id, '\.0*$', ''), '0'), ''), '0') ELSE report_id END AS report_id, CASE WHEN regexp_matches(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '^[0-9]+$') THEN coalesce(nullif(ltrim(CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END, '0'), ''), '0') ELSE CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL ELSE chemical_id END END AS chemical_id,
           produced, imported, onsite_use, sold, byproduct, manufactured_impurity, reactant, formulation_component, article_component, repackaged, process_impurity, recycled, processing_aid, manufacturing_aid, ancillary_use
    FROM chemical_uses
)
SELECT k.report_id, k.stream, u.produced, u.sold, u.reactant, u.ancillary_use
FROM keyed k JOIN uses u ON u.facility_id = k.facility_id AND u.report_id = k.report_id
                        AND u.chemical_id = k.chemical_id
