-- Filled energy-recovery (1-4) and recycling (1-7) slots, one row each.
WITH slots AS (
    SELECT report_id, year, chemical_id, 'Energy recovery' AS activity, s.slot, s.code
    FROM release_reports,
         unnest([{'slot': 1, 'code': energy_method_1}, {'slot': 2, 'code': energy_method_2},
                 {'slot': 3, 'code': energy_method_3}, {'slot': 4, 'code': energy_method_4}]) AS t(s)
    UNION ALL
    SELECT report_id, year, chemical_id, 'Recycling' AS activity, s.slot, s.code
    FROM release_reports,
         unnest([{'slot': 1, 'code': recycling_method_1}, {'slot': 2, 'code': recycling_method_2},
                 {'slot': 3, 'code': recycling_method_3}, {'slot': 4, 'code': recycling_method_4},
                 {'slot': 5, 'code': recycling_method_5}, {'slot': 6, 'code': recycling_method_6},
                 {'slot': 7, 'code': recycling_method_7}]) AS t(s)
)
SELECT report_id, activity, slot::INTEGER AS slot, year, chemical_id, code
FROM slots
WHERE code IS NOT NULL AND trim(code) <> '' AND code <> 'NA'
