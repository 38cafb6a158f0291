-- Every quantity of every release report in kg, rounded half-up to 6 places; zeros dropped.
WITH base AS (
    SELECT report_id, unit, COLUMNS('^(onsite_release_|offsite_transfer_)[0-9]+$'),
           onsite_energy, onsite_recycled, onsite_treated, offsite_recycled, offsite_energy,
           offsite_treated, onsite_managed, onsite_land
    FROM release_reports
), long AS (
    SELECT * FROM base UNPIVOT INCLUDE NULLS (value FOR quantity IN (COLUMNS(* EXCLUDE (report_id, unit))))
), kg AS (
    SELECT report_id, quantity,
           CASE WHEN unit = 'Pounds' THEN value * 0.453592 WHEN unit = 'Grams' THEN value * 0.001
                ELSE value END AS v
    FROM long
)
SELECT report_id, quantity, sign(v) * floor(abs(v) * 1e6 + 0.5) / 1e6 AS kg
FROM kg
WHERE v IS NULL OR floor(abs(v) * 1e6 + 0.5) <> 0
