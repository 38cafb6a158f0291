-- Reports naming exactly one method for an activity, with that method.
WITH ws AS (
    SELECT report_id, year,
           list_filter([s1_method_1, s1_method_2, s1_method_3, s1_method_4, s1_method_5, s1_method_6, s1_method_7, s1_method_8,
                        s2_method_1, s2_method_2, s2_method_3, s2_method_4, s2_method_5, s2_method_6, s2_method_7, s2_method_8,
                        s3_method_1, s3_method_2, s3_method_3, s3_method_4, s3_method_5, s3_method_6, s3_method_7, s3_method_8,
                        s4_method_1, s4_method_2, s4_method_3, s4_method_4, s4_method_5, s4_method_6, s4_method_7, s4_method_8,
                        s5_method_1, s5_method_2, s5_method_3, s5_method_4, s5_method_5, s5_method_6, s5_method_7, s5_method_8],
                       lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA') AS codes
    FROM waste_streams
), rr AS (
    SELECT report_id, year,
           list_filter([recycling_method_1, recycling_method_2, recycling_method_3, recycling_method_4,
                        recycling_method_5, recycling_method_6, recycling_method_7],
                       lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA') AS rec,
           list_filter([energy_method_1, energy_method_2, energy_method_3, energy_method_4],
                       lambda m: m IS NOT NULL AND trim(m) <> '' AND m <> 'NA') AS en
    FROM release_reports
)
SELECT report_id, 'Treatment' AS activity, year, codes[1] AS method FROM ws WHERE len(codes) = 1
UNION ALL SELECT report_id, 'Recycling', year, rec[1] FROM rr WHERE len(rec) = 1
UNION ALL SELECT report_id, 'Energy recovery', year, en[1] FROM rr WHERE len(en) = 1
