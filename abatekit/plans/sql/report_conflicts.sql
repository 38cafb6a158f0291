-- Reports whose yearly files lack rows, disagree on shared columns, or state an amount without a method or the reverse.
WITH rows AS (
    SELECT 'release_reports' AS file, report_id, year, facility_id, chemical_id FROM release_reports
    UNION ALL SELECT 'waste_streams', report_id, year, facility_id, chemical_id FROM waste_streams
    UNION ALL SELECT 'chemical_uses', report_id, year, facility_id, chemical_id FROM chemical_uses
), keyed AS (
    SELECT file, try_cast(report_id AS DECIMAL(38, 0)) AS report, year,
           CASE WHEN trim(facility_id) <> '' AND facility_id <> 'NA' THEN facility_id END AS facility_id,
           CASE WHEN trim(chemical_id) = '' OR chemical_id = 'NA' THEN NULL
                WHEN regexp_full_match(chemical_id, '[0-9]+') THEN coalesce(nullif(ltrim(chemical_id, '0'), ''), '0')
                ELSE chemical_id END AS chemical_id
    FROM rows
), reports AS (
    SELECT report, min(year) AS year, count_if(file = 'release_reports') AS releases, count_if(file = 'chemical_uses') AS uses,
           count(DISTINCT year) AS years, count(DISTINCT facility_id) AS facilities, count(DISTINCT chemical_id) AS chemicals
    FROM keyed WHERE report IS NOT NULL GROUP BY report
), treated AS (
    SELECT try_cast(report_id AS DECIMAL(38, 0)) AS report, bool_or(len(list_filter(
               [s1_method_1, s1_method_2, s1_method_3, s1_method_4, s1_method_5, s1_method_6, s1_method_7, s1_method_8,
                               s2_method_1, s2_method_2, s2_method_3, s2_method_4, s2_method_5, s2_method_6, s2_method_7, s2_method_8,
                               s3_method_1, s3_method_2, s3_method_3, s3_method_4, s3_method_5, s3_method_6, s3_method_7, s3_method_8,
                               s4_method_1, s4_method_2, s4_method_3, s4_method_4, s4_method_5, s4_method_6, s4_method_7, s4_method_8,
                               s5_method_1, s5_method_2, s5_method_3, s5_method_4, s5_method_5, s5_method_6, s5_method_7, s5_method_8],
               lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA')) > 0) AS method
    FROM waste_streams GROUP BY 1
), released AS (
    SELECT try_cast(report_id AS DECIMAL(38, 0)) AS report,
           bool_or(coalesce(NOT isnan(onsite_treated) AND onsite_treated <> 0, false)) AS treated,
           bool_or(coalesce(NOT isnan(onsite_energy) AND onsite_energy <> 0, false)) AS burnt,
           bool_or(coalesce(NOT isnan(onsite_recycled) AND onsite_recycled <> 0, false)) AS recycled,
           bool_or(len(list_filter([energy_method_1, energy_method_2, energy_method_3, energy_method_4],
                                   lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA')) > 0) AS energy_method,
           bool_or(len(list_filter([recycling_method_1, recycling_method_2, recycling_method_3, recycling_method_4,
                                    recycling_method_5, recycling_method_6, recycling_method_7],
                                   lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA')) > 0) AS recycling_method
    FROM release_reports GROUP BY 1
), activities AS (
    SELECT report, 'Treatment' AS part, r.treated AS amount, coalesce(t.method, false) AS method
    FROM released r LEFT JOIN treated t USING (report)
    UNION ALL SELECT report, 'Energy recovery', burnt, energy_method FROM released
    UNION ALL SELECT report, 'Recycling', recycled, recycling_method FROM released
), found AS (
    SELECT report, 'missing' AS conflict, 'release_reports' AS part FROM reports WHERE releases = 0
    UNION ALL SELECT report, 'missing', 'chemical_uses' FROM reports WHERE uses = 0
    UNION ALL SELECT report, 'mismatch', 'year' FROM reports WHERE years > 1
    UNION ALL SELECT report, 'mismatch', 'facility_id' FROM reports WHERE facilities > 1
    UNION ALL SELECT report, 'mismatch', 'chemical_id' FROM reports WHERE chemicals > 1
    UNION ALL SELECT report, 'no_method', part FROM activities WHERE amount AND NOT method
    UNION ALL SELECT report, 'no_quantity', part FROM activities WHERE method AND NOT amount
)
SELECT report::VARCHAR AS report_id, conflict, part, year FROM found JOIN reports USING (report)
