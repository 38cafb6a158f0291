-- Chemical-use rows that occur more than once (nulls equal), with their copy count.
SELECT report_id, year, facility_id, chemical_id, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY COLUMNS(*)) AS copies,
           row_number() OVER (PARTITION BY COLUMNS(*)) AS rn
    FROM chemical_uses
)
WHERE copies > 1 AND rn = 1
