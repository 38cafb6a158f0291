-- Every reported stream efficiency with its band (NaN gives null).
WITH s AS (
    SELECT report_id, 1 AS stream, s1_efficiency AS e FROM waste_streams
    UNION ALL SELECT report_id, 2, s2_efficiency FROM waste_streams
    UNION ALL SELECT report_id, 3, s3_efficiency FROM waste_streams
    UNION ALL SELECT report_id, 4, s4_efficiency FROM waste_streams
    UNION ALL SELECT report_id, 5, s5_efficiency FROM waste_streams
), b AS (
    SELECT report_id, stream, e, lower(CAST(e AS VARCHAR)) LIKE '%nan%' AS is_nan, abs(e) AS a FROM s WHERE e IS NOT NULL
)
SELECT report_id, stream, e AS efficiency,
       CASE WHEN is_nan THEN NULL
            ELSE CASE WHEN a <= 50 THEN 'E6' WHEN a <= 95 THEN 'E5' WHEN a <= 99 THEN 'E4'
                      WHEN a <= 99.99 THEN 'E3' WHEN a <= 99.9999 THEN 'E2' ELSE 'E1' END
       END AS band
FROM b
